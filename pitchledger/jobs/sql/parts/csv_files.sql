SELECT file_name, table_name, string_split(headers, ',') AS expected
FROM (VALUES
    ('teams.csv', 'Teams',
        'TeamID,TeamName,FoundedYear,HomeCity,ManagerName,StadiumName,StadiumCapacity,Country'),
    ('players.csv', 'Players',
        'PlayerID,TeamID,Name,Position,DateOfBirth,Nationality,ContractUntil,MarketValue'),
    ('matches.csv', 'Matches',
        'MatchID,Date,HomeTeamID,AwayTeamID,HomeTeamScore,AwayTeamScore,Stadium,Referee'),
    ('player_stats.csv', 'Player Stats',
        'StatID,PlayerID,MatchID,Goals,Assists,YellowCards,RedCards,MinutesPlayed'),
    ('transfers.csv', 'Player Transfers',
        'TransferID,PlayerID,FromTeamID,ToTeamID,TransferDate,TransferFee,ContractDuration')
) AS files(file_name, table_name, headers)
