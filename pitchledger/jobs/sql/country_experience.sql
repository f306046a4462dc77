SELECT player_id, PlayedInFrance, DateJoinedFrenchTeam, PlayedInItaly, DateJoinedItalianTeam
FROM $player_summary
