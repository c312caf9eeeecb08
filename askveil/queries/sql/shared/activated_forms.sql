-- The forms whose current entry an activate request makes active.
SELECT form_id
FROM activations
SEMI JOIN forms USING (entry_no)
WHERE message = 'Form activated successfully'
