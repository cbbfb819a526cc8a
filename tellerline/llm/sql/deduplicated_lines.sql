WITH split AS (
    SELECT doc_id, string_split(text, chr(10)) AS lines FROM documents
),
windows AS (
    SELECT doc_id, start, lines[start:start + 2] AS content
    FROM split, unnest(range(1, len(lines) - 1)) AS starts (start)
),
later AS (
    SELECT doc_id, start
    FROM windows
    WHERE regexp_matches(array_to_string(content, ''), '[^\x20\x09-\x0D]')
    QUALIFY row_number() OVER (PARTITION BY content ORDER BY doc_id, start) > 1
),
covered AS (
    SELECT doc_id, list(DISTINCT start + step) AS places
    FROM later, range(3) AS steps (step)
    GROUP BY doc_id
),
marked AS (
    SELECT doc_id, lines, coalesce(places, []) AS places FROM split LEFT JOIN covered USING (doc_id)
)
SELECT
    doc_id,
    CASE WHEN lines IS NOT NULL THEN coalesce(
        array_to_string(list_filter(lines, lambda line, i: NOT list_contains(places, i)), chr(10)),
        ''
    ) END AS text,
    len(places) AS n_removed,
    len(list_filter(places, lambda i: NOT list_contains(places, i - 1)))::INTEGER AS n_spans
FROM marked
