SELECT stat_id FROM player_stats WHERE stat_id IN (SELECT statid FROM stats_feed)
