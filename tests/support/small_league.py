"""Two deliveries of synthetic league data with boundary values for the rules."""

from __future__ import annotations

from pathlib import Path

FIRST_DELIVERY = {
    "teams.csv": """\
TeamID,TeamName,FoundedYear,HomeCity,ManagerName,StadiumName,StadiumCapacity,Country
1,Lions,1950,Lyon,M1,S1,50000,France
2,Wolves,1927,Rome,M2,S2,60000,Italy
3,Owls,1919,Leeds,M3,S3,30000,England
4,Idle,2001,Vigo,M4,S4,1000,Spain
""",
    "players.csv": """\
PlayerID,TeamID,Name,Position,DateOfBirth,Nationality,ContractUntil,MarketValue
1,1,Ana,FW,2000-01-08,FR,2026-06-30,100
2,1,Ben,FW,2000-01-09,FR,2026-06-30,200
3,2,Cal,MF,1995-01-09,IT,2027-06-30,300
4,3,Dev,DF,1995-01-08,GB,2025-06-30,400
5,1,Eli,GK,2005-06-01,FR,2028-06-30,500
6,,Fin,MF,,ES,,
""",
    "matches.csv": """\
MatchID,Date,HomeTeamID,AwayTeamID,HomeTeamScore,AwayTeamScore,Stadium,Referee
1,2024-09-01,1,2,2,0,S1,Ida
2,2024-09-08,2,3,0,0,S2,Jon
3,2024-09-15,3,1,0,3,S3,Ida
4,2024-09-22,1,3,,,S1,Jon
""",
    "player_stats.csv": """\
StatID,PlayerID,MatchID,Goals,Assists,YellowCards,RedCards,MinutesPlayed
1,1,1,2,0,0,0,90
2,1,3,1,1,2,0,90
3,1,4,0,0,3,0,120
4,2,3,3,0,2,2,301
5,3,2,0,0,0,0,45
5,3,2,1,4,2,,80
6,4,2,,9,,,
7,99,1,9,0,0,5,90
8,,1,0,0,0,0,90
""",
    "transfers.csv": """\
TransferID,PlayerID,FromTeamID,ToTeamID,TransferDate,TransferFee,ContractDuration
1,3,1,2,2021-07-01,500,3
2,4,,1,2018-07-01,900,2
3,4,2,1,2020-07-01,100,1
4,1,3,2,2019-01-15,900,4
5,99,1,2,2022-01-01,5000,5
""",
}

# Ben changes team, Eli is missing from the snapshot and Gus is new.
SECOND_DELIVERY = FIRST_DELIVERY | {
    "players.csv": FIRST_DELIVERY["players.csv"]
    .replace("2,1,Ben", "2,2,Ben")
    .replace(
        "5,1,Eli,GK,2005-06-01,FR,2028-06-30,500",
        "7,3,Gus,FW,1999-03-03,GB,2027-06-30,700",
    )
}


def write_files(folder: Path, files: dict[str, str]) -> str:
    for name, text in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(text.encode())
    return str(folder)
