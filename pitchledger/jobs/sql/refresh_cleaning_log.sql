WITH stat_states AS $states(player_stats, $stat_lines, stat_id, $runs),
transfer_states AS $states(transfer_history, $transfer_lines, trans_id, $runs),
seen_stats AS (FROM $checked(stat_states, $runs) WHERE NOT is_orphan OR run = checked_at),
large_squads AS (
    SELECT run, team_id FROM $states(players, $player_lines, player_id, $runs)
    GROUP BY ALL
    HAVING count(*) > 11
)
SELECT run AS delivery_id, stat_id AS row_id, 'Player Stats' AS table_name, reason
FROM $violations(seen_stats)
UNION ALL
SELECT run, trans_id, 'Player Transfers',
    'ForeignKeyViolation: player_id not present in players table'
FROM $checked(transfer_states, $runs)
WHERE is_orphan AND run = checked_at
UNION ALL
SELECT run, team_id, 'Teams', 'Team has more than 11 players'
FROM $states(teams, $team_lines, team_id, $runs)
SEMI JOIN large_squads USING (run, team_id)
