-- Final losses per combination of settings.
SELECT target_set, history_rows, horizon, units, count(*) AS runs, count(DISTINCT station) AS stations,
       count(*) FILTER (scored) AS scored_runs, avg(loss) FILTER (scored) AS mean_loss,
       avg(val_loss) FILTER (scored) AS mean_val_loss, min(val_loss) FILTER (scored) AS best_val_loss
FROM training_runs JOIN (SELECT *, loss + val_loss IS NOT NULL AS scored FROM final_epoch_losses) USING (run_id)
GROUP BY ALL
