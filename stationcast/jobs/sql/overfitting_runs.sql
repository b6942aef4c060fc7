-- Runs that went on past their best validation loss.
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY val_loss, epoch_no) AS by_merit,
           row_number() OVER (PARTITION BY run_id ORDER BY epoch_no DESC) AS by_age
    FROM standing_epochs
    WHERE loss IS NOT NULL AND val_loss IS NOT NULL
)
SELECT run_id, station, best.epoch_no AS best_epoch, newest.epoch_no AS last_epoch,
       best.val_loss AS best_val_loss, newest.val_loss AS last_val_loss
FROM training_runs JOIN ranked AS best USING (run_id) JOIN ranked AS newest USING (run_id)
WHERE best.by_merit = 1 AND newest.by_age = 1 AND newest.val_loss > best.val_loss AND newest.loss < best.loss
