SELECT s.line_id AS stat_line_id, m.line_id AS match_line_id, delivery_id, match_id, match_date,
    player_id, goals
FROM $stat_lines AS s
JOIN $match_lines AS m USING (delivery_id, match_id)
