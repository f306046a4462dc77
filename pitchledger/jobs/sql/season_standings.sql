SELECT *, (rank() OVER (
    PARTITION BY season, country
    ORDER BY points DESC, goals_for - goals_against DESC, goals_for DESC
))::INTEGER AS place
FROM (
    SELECT year(match_date - INTERVAL 6 MONTH)::INTEGER AS season, team_id, country,
        count(*) AS played, count(*) FILTER (own > other) AS wins,
        count(*) FILTER (own = other) AS draws, count(*) FILTER (own < other) AS losses,
        sum(own)::BIGINT AS goals_for, sum(other)::BIGINT AS goals_against,
        3 * wins + draws AS points
    FROM $team_matches
    GROUP BY 1, 2, 3
)
