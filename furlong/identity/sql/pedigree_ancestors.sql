WITH RECURSIVE parentage AS MATERIALIZED (
    SELECT
        participant_nom AS foal,
        unnest([participant_nom_pere, participant_nom_mere]) AS parent,
        unnest([true, false]) AS is_sire
    FROM {{current_runners}}
),
spellings AS (SELECT unnest([foal, parent]) AS spelling FROM parentage),
known AS MATERIALIZED (SELECT * FROM {{normalized_names}} WHERE normalized <> 'UNKNOWN'),
links AS MATERIALIZED (
    SELECT DISTINCT younger.normalized AS child, older.normalized AS parent, is_sire
    FROM parentage
    JOIN known AS younger ON younger.spelling = parentage.foal
    JOIN known AS older ON older.spelling = parentage.parent
),
lines (horse_name, ancestor_name, is_sire, depth)
USING KEY (horse_name, ancestor_name, is_sire) AS (
    SELECT child, parent, is_sire, 1 FROM links
    UNION ALL
    SELECT DISTINCT lines.horse_name, links.parent, lines.is_sire, lines.depth + 1
    FROM lines
    JOIN links ON links.child = lines.ancestor_name
    ANTI JOIN recurring.lines AS seen
        ON seen.horse_name = lines.horse_name AND seen.ancestor_name = links.parent
        AND seen.is_sire = lines.is_sire
)
SELECT
    horse_name, ancestor_name, min(depth) AS generation,
    bool_or(is_sire) AS via_sire, bool_or(NOT is_sire) AS via_dam
FROM lines
WHERE horse_name <> ancestor_name
GROUP BY ALL
