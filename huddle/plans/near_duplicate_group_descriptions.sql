-- Group pairs whose descriptions share at least 80% of their 5-word shingles
-- (exact Jaccard over all pairs of distinct descriptions).
WITH d AS (
    SELECT DISTINCT group_id, description FROM groups_raw
    WHERE group_id IS NOT NULL AND description IS NOT NULL
), w AS (
    SELECT group_id, description,
           list_filter(string_split_regex(lower(description), '\s+'), lambda x: x <> '') AS words
    FROM d
), s AS (
    SELECT group_id,
           list_distinct([array_to_string(words[i:i + 4], ' ')
                          FOR i IN range(1, len(words) - 3)]) AS shingles
    FROM w WHERE len(words) >= 5
), p AS (
    SELECT least(a.group_id, b.group_id) AS g1, greatest(a.group_id, b.group_id) AS g2,
           CAST(len(list_intersect(a.shingles, b.shingles)) AS DOUBLE)
               / (len(a.shingles) + len(b.shingles) - len(list_intersect(a.shingles, b.shingles)))
               AS similarity
    FROM s a JOIN s b ON a.group_id < b.group_id
)
SELECT g1, g2, max(similarity) AS similarity FROM p GROUP BY g1, g2 HAVING max(similarity) >= 0.8
