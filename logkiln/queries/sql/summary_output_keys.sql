SELECT format('processed/{0}/{1}_{0}_summary.json', log_type,
              strftime(timezone('UTC', uploaded_at), '%Y%m%d_%H%M%S')) AS output_key,
       log_type, count(*) AS summaries,
       last(upload_id ORDER BY uploaded_at, upload_id) AS visible_upload_id,
       last(source_file ORDER BY uploaded_at, upload_id) AS visible_source_file,
       (sum(total) - last(total ORDER BY uploaded_at, upload_id))::BIGINT AS hidden_total
FROM upload_outcomes
WHERE outcome = 'processed'
GROUP BY ALL
