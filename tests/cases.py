"""Synthetic leagues small enough to verify by hand."""

from tests.support import player_fact, team_fact

LUCK_GAMES = [
    # An unlucky loss, a lucky win, a tie at the median and a tied rank spanning both halves.
    (1, 1, 1, 100, 2, 90),
    (1, 1, 3, 60, 4, 50),
    (1, 2, 1, 80, 3, 80),
    (1, 2, 2, 95.5, 4, 40),
    (1, 3, 1, 70, 4, 120),
    (1, 3, 2, 70, 3, 30),
    # A bye that shifts the median.
    (2, 1, 11, 10, 12, 20),
    (2, 1, 13, 30, 14, 40),
    (2, 1, 15, 50, None, None),
    # A null score, which ranks last.
    (3, 1, 21, None, 22, 30),
    (3, 1, 23, 20, 24, 10),
    # A median that would be inexact in double precision.
    (4, 1, 31, 0.01, 32, 0.05),
    (4, 1, 33, 0.10, 34, 0.20),
    (4, 1, 35, 0.50, 36, 0.60),
]


def make_single_matchup(away_days: int = 7) -> dict[str, list]:
    """Build the tables for one matchup between two teams with the same name.

    Team 1 has no data for day 3; team 2 has no pitcher and no player points.
    """
    lineups = [
        (1, 101, 1, 0, 5),
        (1, 101, 2, 0, 7),
        (1, 101, 4, 14, -3),
        (1, 102, 1, 1, 8),
        (1, 102, 2, 16, 50),
        (1, 103, 1, 2, 4),
        (1, 103, 2, 17, 50),
        (1, 104, 1, 19, 4),
        (1, 104, 2, None, 50),
        (1, 105, 1, 15, 6.5),
        (1, 106, 1, 13, None),
        (2, 201, 1, 0, None),
    ]
    return {
        "league": [(1, "Valley <League>", 1)],
        "team": [(1, "A & <B>"), (2, "A & <B>")],
        "player": [
            (101, "Ann", "Able"),
            (102, "Bo", "B&B"),
            (103, "Cy", "Cole"),
            (104, "Di", "Dunn"),
            (105, "Ed", None),
            (106, "Gil", "Gray"),
            (201, "Flo", "Fox"),
        ],
        "matchup": [(1, 1, 1, 1, 2)],
        "player_facts": [player_fact(1, *row) for row in lineups],
        "team_facts": [
            *(
                team_fact(1, 1, day, points)
                for day, points in ((1, 27.5), (2, 7), (4, -2))
            ),
            *(team_fact(1, 2, day, 1) for day in range(1, away_days + 1)),
        ],
        "email_list": [
            ("b@example.com", 1, 0, None, None),
            ("b@example.com", 1, 0, None, None),
            ("a@example.com", 1, 1, None, None),
            ("c@example.com", 0, 1, None, None),
            ("d@example.com", None, 0, None, None),
        ],
    }
