-- Each run's last losses.
SELECT run_id, count(epoch_no) OVER (PARTITION BY run_id) AS epochs, epoch_no AS final_epoch, loss, val_loss
FROM training_runs LEFT JOIN standing_epochs USING (run_id)
QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY epoch_no DESC) = 1
