-- The losses last logged for each run and epoch.
SELECT run_id, epoch_no, if(isfinite(loss), loss, NULL) AS loss, if(isfinite(val_loss), val_loss, NULL) AS val_loss
FROM epoch_losses
QUALIFY row_number() OVER (PARTITION BY run_id, epoch_no ORDER BY logged_at DESC) = 1
