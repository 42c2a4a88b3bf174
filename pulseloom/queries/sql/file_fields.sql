-- uses: session_files
-- One row per field of every non-blank line, read both as a number and as a time.
WITH lines AS (
    SELECT path, unnest(kept) AS line, generate_subscripts(kept, 1) AS line_no
    FROM (
        SELECT path, [l FOR l IN string_split(content, chr(10)) IF regexp_matches(l, '\S')] AS kept
        FROM session_files
    )
), fields AS (
    SELECT path, line_no, regexp_replace(unnest(string_split(line, ',')), '^\s+|\s+$', '', 'g') AS text,
        generate_subscripts(string_split(line, ','), 1) AS field_no
    FROM lines
), numbers AS (
    SELECT *,
        if(regexp_full_match(text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(try_cast(text AS DOUBLE)),
            try_cast(text AS DOUBLE), NULL) AS number,
        regexp_extract(text, '^(\d{4}-\d\d-\d\d[ T](?:[01]\d|2[0-3]):\d\d:\d\d)(\.\d+)?(Z|[+-]\d\d:\d\d)?$',
            ['clock', 'fraction', 'zone']) AS stamp
    FROM fields
), instants AS (
    SELECT *,
        if(number IS NOT NULL, try_cast(try_cast(text AS DECIMAL(24, 6)) * 1000000 AS BIGINT),
            epoch_us(try_cast(stamp.clock || if(stamp.zone = '', 'Z', stamp.zone) AS TIMESTAMPTZ))
            + (('0' || stamp.fraction)::DECIMAL(24, 6) * 1000000)::BIGINT) AS micros
    FROM numbers
)
SELECT path, line_no, field_no, text, number,
    if(micros >= epoch_us(TIMESTAMP '1900-01-01') AND micros < epoch_us(TIMESTAMP '2201-01-01'),
        make_timestamptz(micros), NULL) AS instant
FROM instants
