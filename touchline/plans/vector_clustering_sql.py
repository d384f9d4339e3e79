"""Vector file validation in DuckDB SQL."""

from touchline.plans.shared_sql import DECIMAL_PATTERN, strip_whitespace

READ_VECTOR_FILE = f"""
WITH lines AS (
    SELECT line_no, string_split({strip_whitespace("line_text")}, chr(9)) AS fields
    FROM vector_lines WHERE {strip_whitespace("line_text")} <> ''),
parsed AS (
    SELECT line_no, len(fields)::INTEGER AS n_fields,
        [try_cast(trim(field) AS DOUBLE) FOR field IN fields
            IF regexp_full_match(field, ' *{DECIMAL_PATTERN}([eE][+-]?[0-9]+)? *')
                AND isfinite(try_cast(trim(field) AS DOUBLE))] AS numbers
    FROM lines)
SELECT line_no,
    CASE WHEN n_fields <> 10 THEN 'wrong_width' WHEN len(numbers) < 10 THEN 'bad_number'
        ELSE 'ok' END AS status,
    n_fields, CASE WHEN status = 'ok' THEN numbers END AS features
FROM parsed"""
