WITH lines AS $split_lines,
winners AS (
    SELECT table_name, $as_id(raw_id) AS id, $as_id(player) AS player_id, $as_id(team) AS team_id,
        $as_int(yellow) AS yellow_cards, $as_int(red) AS red_cards
    FROM (
        SELECT *, fields[list_position(names, expected[1])] AS raw_id, $field(PlayerID) AS player,
            $field(TeamID) AS team, $field(YellowCards) AS yellow, $field(RedCards) AS red
        FROM lines
        WHERE kind = 'record'
    )
    QUALIFY row_number() OVER (PARTITION BY table_name, id ORDER BY folder DESC, line_id DESC) = 1
),
loaded_players AS (SELECT * FROM winners WHERE table_name = 'Players'),
judged AS (
    SELECT table_name,
        table_name IN ('Player Stats', 'Player Transfers')
            AND (player_id IN (SELECT id FROM loaded_players)) IS NOT TRUE AS is_orphan,
        CASE table_name
            WHEN 'Teams'
                THEN id IN (SELECT team_id FROM loaded_players GROUP BY 1 HAVING count(*) > 11)
            WHEN 'Player Stats' THEN red_cards > 1 OR yellow_cards > 2
                OR (yellow_cards = 2 AND coalesce(red_cards, 0) <> 1)
        END AS is_flagged
    FROM winners
)
SELECT table_name,
    count(*) FILTER (kind = 'record') AS old_count,
    count(*) FILTER (NOT is_orphan) AS new_count,
    count(*) FILTER (kind = 'broken') AS broken_lines,
    count(*) FILTER (is_orphan) AS quarantined,
    count(*) FILTER (is_flagged AND NOT is_orphan) AS flagged
FROM (
    SELECT table_name FROM $csv_files
    UNION ALL BY NAME SELECT table_name, kind FROM lines
    UNION ALL BY NAME SELECT * FROM judged
)
GROUP BY table_name
