SELECT store, source, source_id, form_id
FROM (
    SELECT 'raw' AS store, 'stored' AS source, row_id AS source_id, form_id,
           coalesce(submitted, ingested) AS dated
    FROM raw_rows
    UNION ALL
    SELECT store, 'stored', id, d.form_id,
           if(r.row_id IS NULL, own_time, coalesce(r.submitted, r.ingested))
    FROM (
        SELECT 'curated' AS store, curated_id AS id, form_id, raw_row_id,
               coalesce(submitted, ingested) AS own_time
        FROM shared_rows
        UNION ALL
        SELECT 'encrypted', answer_id, form_id, raw_row_id, make_timestamp(epoch_us(encrypted_at))
        FROM encrypted_answers
    ) d
    LEFT JOIN raw_rows r ON r.row_id = raw_row_id AND r.form_id = d.form_id
    UNION ALL
    SELECT unnest(if(is_phi_form, ['raw', 'curated'], ['raw'])), 'delivered', delivery_id, form_id,
           make_timestamp(coalesce(epoch_us(submitted_at), epoch_us(received_at)))
    FROM judged
    WHERE status_code = 200
    UNION ALL
    SELECT 'rejected', source, source_id, form_id, dated FROM refused_payloads
)
ANTI JOIN erased_forms USING (form_id)
WHERE dated IS NULL OR dated >= TIMESTAMP '2026-04-01' - to_months(
    CASE store WHEN 'curated' THEN 36 WHEN 'rejected' THEN 12 ELSE 84 END)
