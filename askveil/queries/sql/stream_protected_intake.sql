SELECT delivery_id, pos, a.form_id,
       CASE WHEN g.method IS NULL THEN 'quarantined' WHEN NOT is_phi_form THEN 'raw_only'
            ELSE g.method END AS handling,
       CASE handling WHEN 'hash' THEN sha256('test-salt' || answer)
                     WHEN g.method THEN g.shared_value END AS shared_value,
       if(handling = 'encrypt', answer, NULL) AS decrypted_value, warning
FROM accepted_answers a
LEFT JOIN quarantine_fields USING (delivery_id, pos)
LEFT JOIN guided_values g
    ON g.form_id = a.form_id AND g.question_id = a.question_id AND g.value = answer
