-- Per archive: the single CSV candidate member, the candidate count and the status.
WITH members AS (
    SELECT DISTINCT archive_name, member_path FROM trip_files
),
flagged AS (
    SELECT
        archive_name,
        member_path,
        lower(member_path) LIKE '%.csv'
            AND NOT list_contains(string_split(member_path, '/'), '__MACOSX')
            AND NOT starts_with(string_split(member_path, '/')[-1], '.') AS candidate
    FROM members
),
per_archive AS (
    SELECT archive_name,
        CAST(count(*) FILTER (WHERE candidate) AS INTEGER) AS candidates,
        max(member_path) FILTER (WHERE candidate) AS one
    FROM flagged GROUP BY archive_name
)
SELECT archive_name,
    CASE WHEN candidates = 1 THEN one END AS csv_member,
    candidates,
    CASE WHEN candidates = 1 THEN 'ok' WHEN candidates = 0 THEN 'no_csv' ELSE 'several_csv' END AS status
FROM per_archive
