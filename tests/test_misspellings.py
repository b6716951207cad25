import random
from collections import Counter, defaultdict
from itertools import combinations

from hitparade.operators.misspellings import misspelt_song_titles
from hitparade.schemas import SONGS


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, above = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (x != y)))
    return row[-1]


def compared_pairs(songs, credits):
    """Every two titles of a label compared."""
    held, artists = defaultdict(Counter), defaultdict(set)
    for song, title, label in songs:
        if title is not None and label is not None:
            form = title.strip().casefold()
            held[label][form] += 1
            artists[label, form] |= {a for s, a in credits if s == song}
    found = set()
    for label, forms in held.items():
        for a, b in combinations(sorted(forms), 2):
            distance = edits(a, b)
            if distance <= 2 and 5 * distance <= min(len(a), len(b)):
                found.add((label, a, b, distance, forms[a], forms[b], bool(artists[label, a] & artists[label, b])))
    return found


def test_pairs_equal_those_of_comparing_all_titles(spark):
    # Made-up titles with random slips, among them repeated words, other scripts and letters outside the basic plane.
    draw = random.Random(5)
    bases = ["la la la la la", "aaaaaaaaaaaa", "Night Drive", "hello", "Straße nach 𝄞 Süden", "ночь без сна", "Summer (Remix)", "Winter (Remix)", "abc", ""]
    titles = []
    for _ in range(400):
        letters = list(draw.choice(bases))
        for _ in range(draw.randrange(4)):
            k = draw.randrange(len(letters) + 1)
            letters[k : k + draw.randrange(2)] = draw.choice(["", "a", "x", " ", "ß", "𝄞"])
        titles.append(draw.choice(["", " "]) + draw.choice([str, str.upper])("".join(letters)))
    songs = [(k, title, draw.choice([1, 1, 2])) for k, title in enumerate(titles)]
    songs += [(1000, None, 1), (1001, "Night Drive", None), (1002, "Night Drivee", 3), (1003, "Night Drive " * 40, 1), (1004, "Night Drive " * 40 + "s", 1)]
    credits = [(song[0], draw.randrange(30)) for song in songs for _ in range(2)]
    got = misspelt_song_titles(spark.createDataFrame(songs, SONGS), spark.createDataFrame(credits, "song_id long, artist_id long").distinct())
    rows = [tuple(r) for r in got.collect()]
    want = compared_pairs(songs, credits)
    assert len(rows) == len(set(rows)) and set(rows) == want
    assert {r[3] for r in want} == {1, 2} and {r[6] for r in want} == {True, False}


def test_no_titles(spark):
    assert misspelt_song_titles(spark.createDataFrame([], SONGS), spark.createDataFrame([], "song_id long, artist_id long")).collect() == []
