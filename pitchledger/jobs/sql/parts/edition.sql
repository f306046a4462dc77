-- The control totals of edition $1, with the teams $2, players $3, matches $4, stats $5 and deals $6.
SELECT $1 AS edition, output_name, row_count, coalesce(total, 0)::DECIMAL(28,2) AS value_total
FROM (
    SELECT 'cleaned_teams', count(*), sum(stadium_capacity)::DECIMAL(28,2) FROM $2
    UNION ALL SELECT 'cleaned_players', count(*), sum(market_value) FROM $3
    UNION ALL SELECT 'cleaned_matches', count(*), sum(home_team_score)::BIGINT FROM $4
    UNION ALL SELECT 'cleaned_player_stats', count(*), sum(red_cards)::BIGINT FROM $5
    UNION ALL SELECT 'cleaned_transfer_history', count(*), sum(trans_fee) FROM $6
    UNION ALL SELECT 'final_view', count(*), (SELECT sum(goals)::BIGINT FROM $5) FROM $3
    UNION ALL SELECT 'final_view.csv', count(*), (SELECT sum(assists)::BIGINT FROM $5) FROM $3
) AS outputs (output_name, row_count, total)
