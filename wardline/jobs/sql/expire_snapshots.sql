WITH statuses AS (
    SELECT store_id, version_id, folders,
           CASE WHEN published_at IS NULL THEN if(epoch(started_at) < cutoff, 'abandoned', 'pending')
                WHEN row_number() OVER newest_first = 1 THEN 'current'
                WHEN row_number() OVER newest_first <= 2 OR epoch(lag(published_at) OVER newest_first) >= cutoff
                THEN 'retained' ELSE 'expired' END AS status
    FROM store_versions, (SELECT epoch(TIMESTAMP '2026-06-23') AS cutoff)
    WINDOW newest_first AS (PARTITION BY store_id ORDER BY published_at DESC NULLS LAST, version_id DESC)
),
deletable AS (
    SELECT store_id, max(version_id) AS version_id, coalesce(any_value(size_bytes), 0) AS size
    FROM store_files LEFT JOIN (SELECT *, unnest(folders) AS folder FROM statuses) USING (store_id, folder)
    WHERE epoch(modified_at) < epoch(TIMESTAMP '2026-06-23') AND store_id IN (SELECT store_id FROM statuses)
    GROUP BY store_id, file_id
    HAVING count(*) FILTER (status IN ('current', 'retained', 'pending')) = 0
)
SELECT listed.store_id, listed.version_id, status,
       count(size) AS deletable_files, coalesce(sum(size), 0)::BIGINT AS deletable_bytes
FROM (SELECT store_id, version_id, status FROM statuses UNION SELECT store_id, NULL, 'leftover' FROM statuses) AS listed
LEFT JOIN deletable ON listed.store_id = deletable.store_id AND listed.version_id IS NOT DISTINCT FROM deletable.version_id
GROUP BY ALL
