SELECT delivery_id, j.form_id,
       CASE WHEN epoch_us(received_at) < epoch_us(TIMESTAMP '2026-03-08') THEN 'restored'
            WHEN epoch_us(received_at) < epoch_us(TIMESTAMP '2026-03-15') THEN 'skipped'
            ELSE 'processed'
       END AS recovery,
       status_code AS first_code, coalesce(replay_code, 200) AS final_code,
       (final_code = 200)::BIGINT AS raw_rows,
       (final_code = 200 AND coalesce(is_phi_form, false))::BIGINT AS curated_rows
FROM judged j
LEFT JOIN replay_rejected USING (delivery_id)
