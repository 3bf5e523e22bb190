-- Each document entry with its value as a report shows it.
-- uses: document_entries
SELECT *,
    coalesce(
        if(finite_value <= -0.0005, '-', '')
            || ltrim(reverse(regexp_replace(reverse(split_part(digits, '.', 1)), '(\d{3})', '\1,', 'g')), ',')
            || rtrim('.' || split_part(digits, '.', 2), '.0'),
        'N/A'
    ) AS value_text
FROM (
    SELECT *,
        abs(finite_value)::VARCHAR AS shortest,
        CASE
            WHEN abs(finite_value) < 1e-4 THEN '0'
            WHEN abs(finite_value) < 1e16 THEN shortest::DECIMAL(38, 3)::VARCHAR
            ELSE rpad(replace(split_part(shortest, 'e', 1), '.', ''), split_part(shortest, 'e', 2)::INT + 1, '0')
        END AS digits
    FROM document_entries
)
