-- Each model call with whether it succeeded.
SELECT *, error_text IS NULL AND coalesce(reply_text, '') <> '' AS succeeded FROM model_calls
