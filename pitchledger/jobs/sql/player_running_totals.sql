SELECT stat_id, player_id, match_date, row_number() OVER career AS appearance_no,
    coalesce(sum(goals) OVER career, 0)::BIGINT AS career_goals,
    coalesce(sum(mins_played) OVER career, 0)::BIGINT AS career_minutes,
    coalesce(sum(goals) OVER (career ROWS 4 PRECEDING), 0)::BIGINT AS last5_goals
FROM $dated_appearances
WINDOW career AS (PARTITION BY player_id ORDER BY match_date, stat_id)
