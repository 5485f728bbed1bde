"""Streaks, strength, changes and publication, against plain Python over small made-up
catalogues."""

from __future__ import annotations

import datetime
import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from ringside.operators import ranking
from ringside.operators.ranking import passed_scores
from ringside.plans import fighters, star
from ringside.session import fresh_dir, stored

SCHEMA = """organization string, event_num string, event string, date date, venue string, city string, state string,
country string, attendance int, weight_class string, winner string, loser string, method string, round int, time double,
notes string, fight_card string, event_name string, link string"""


def catalogue(spark, bouts):
    rows = [("X", None, e, d, *[None] * 6, w, l, m, *[None] * 6) for e, d, w, l, m in bouts]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def bouts():
    r = random.Random(3)
    names = ["Ann", "Bo ", "Cy ", "Di", "", None]
    days = [datetime.date(2020, 1, 1) + datetime.timedelta(days=i) for i in range(12)] + [None]
    methods = ["KO", None, "KO", "Draw (split)", "No Contest"]
    found = [(f"e{i % 7}", r.choice(days), r.choice(names), r.choice(names), r.choice(methods)) for i in range(60)]
    return found + found[:5]


def test_streaks_equal_a_plain_loop(spark, bouts):
    days = defaultdict(lambda: defaultdict(list))
    for _, day, winner, loser, method in bouts:
        if day:
            other = method and method.startswith(("Draw", "No Contest"))
            for name, result in ((winner, "win"), (loser, "loss")):
                if name and name.strip():
                    days[name.strip()][day].append("other" if other else result)
    expected = []
    for name, results in days.items():
        best, now = (0, None, None), (0, None, None)
        for day in sorted(results):
            wins = len(results[day])
            now = (now[0] + wins, now[1] or day, day) if set(results[day]) == {"win"} else (0, None, None)
            best = now if now[0] > best[0] else best
        expected.append((name, *best, now[0]))
    found = fighters.winning_streaks(catalogue(spark, bouts)).collect()
    assert sorted(map(tuple, found)) == sorted(expected)


def test_histories_equal_a_plain_loop_and_texts_move_once(spark, bouts):
    named = [(e, d, w.strip(), l.strip(), m) for e, d, w, l, m in bouts if d and w and l and w.strip() and l.strip()]
    named = [b for b in named if b[2] != b[3]]
    expected = []
    for event, day, winner, loser, method in named:
        before = [b for b in named if b[1] < day]
        facts = []
        for name in (winner, loser):
            decided = [b for b in before if not (b[4] or "").startswith(("Draw", "No Contest"))]
            last = max((b[1] for b in before if name in b[2:4]), default=None)
            facts.append((sum(b[2] == name for b in decided), sum(b[3] == name for b in decided), last and (day - last).days))
        (w_wins, w_losses, w_off), (l_wins, l_losses, l_off) = facts
        meetings = sum({winner, loser} == set(b[2:4]) for b in before)
        expected.append(("X", event, day, method, winner, loser, w_wins, w_losses, l_wins, l_losses, w_off, l_off, meetings))
    found = fighters.tale_of_the_tape(catalogue(spark, bouts))
    assert Counter(map(tuple, found.collect())) == Counter(expected)
    assert found._jdf.queryExecution().optimizedPlan().toString().count("Join Inner") == 1


def solved(links):
    nodes = sorted({n for link in links for n in link[:2]})
    at, given = {n: i for i, n in enumerate(nodes)}, Counter()
    for giver, _, weight in links:
        given[giver] += weight
    m = np.zeros((len(nodes), len(nodes)))
    for giver, taker, weight in links:
        m[at[taker], at[giver]] += weight / given[giver]
    for n in nodes:
        if n not in given:
            m[:, at[n]] = 1 / len(nodes)
    return dict(zip(nodes, np.linalg.solve(np.eye(len(nodes)) - 0.85 * m, np.full(len(nodes), 0.15 / len(nodes)))))


def test_scores_are_within_the_error_of_an_exact_solution(spark):
    r = random.Random(5)
    chain = [(f"c{i:03}", f"c{i + 1:03}", 1) for i in range(150)]
    pair = [("a", "b", 1), ("b", "a", 5), ("x1", "a", 1), ("x2", "a", 1), ("b", "end", 1)]
    mixed = [(f"n{r.randrange(40)}", f"n{r.randrange(40, 60) if r.random() < 0.3 else r.randrange(40)}", r.randint(1, 4)) for _ in range(150)]
    links = chain + pair + [link for link in mixed if link[0] != link[1]]
    found = passed_scores(spark.createDataFrame(links, "giver string, taker string, weight long")).collect()
    exact = solved(links)
    assert {row.node for row in found} == set(exact)
    assert max(abs(row.score / exact[row.node] - 1) for row in found) < 1e-3
    assert sum(row.score for row in found) == pytest.approx(1)
    assert passed_scores(spark.createDataFrame([], "giver string, taker string, weight long")).count() == 0


def test_well_connected_nodes_need_few_steps(spark, monkeypatch):
    written = []
    monkeypatch.setattr(ranking, "stored", lambda df, name: written.append(name) or stored(df, name))
    r = random.Random(8)
    links = [(f"n{i}", f"n{j}", r.randint(1, 3)) for i in range(60) for j in r.sample(range(60), 15) if i != j]
    found = passed_scores(spark.createDataFrame(links, "giver string, taker string, weight long")).collect()
    exact = solved(links)
    assert max(abs(row.score / exact[row.node] - 1) for row in found) < 1e-3
    assert (written.count("scores") - 1) * ranking.STEPS <= 16


def test_a_broken_reference_stops_publication(spark, bouts):
    folder = fresh_dir(spark, "test-star")
    with pytest.raises(ValueError, match="nothing has been published"):
        star.published(spark, folder, "bouts")
    tables = star.star_tables(catalogue(spark, bouts))
    assert star.publish(tables, folder) == 0
    names = {b[i].strip() for b in bouts for i in (2, 3) if b[i] and b[i].strip()}
    assert {r.name for r in star.published(spark, folder, "fighters").collect()} == names
    assert star.published(spark, folder, "events").count() == len({b[:2] for b in bouts})
    count = star.published(spark, folder, "bouts").count()
    assert count == sum(any(b[i] and b[i].strip() for i in (2, 3)) for b in bouts)
    for broken in (
        {**tables, "fighters": tables["fighters"].filter("name != 'Ann'")},
        {**tables, "events": tables["events"].unionByName(tables["events"])},
    ):
        with pytest.raises(ValueError, match="not published"):
            star.publish(broken, folder)
    assert star.published(spark, folder, "bouts").count() == count
    assert star.publish(tables, folder) == 1


def test_checks_name_each_broken_rule_and_read_each_table_once(spark):
    def tables(events, fighters, bouts):
        rows = {"events": (events, "event_id string"), "fighters": (fighters, "fighter_id string"), "bouts": (bouts, "event_id string, winner_id string, loser_id string")}
        return {name: stored(spark.createDataFrame(*table), f"test-{name}") for name, table in rows.items()}

    event, fighter = "event ids are not unique", "fighter ids are not unique"
    no_event, no_winner, no_loser = "bouts refer to events that don't exist", "bouts refer to a winner_id that doesn't exist", "bouts refer to a loser_id that doesn't exist"
    # An event's id may equal a fighter's; a side without an id refers to nothing.
    fine = tables([("e",), ("a",)], [("a",), ("b",), ("unused",)], [("e", "a", "b"), ("e", "a", None), ("e", "a", "b"), ("a", None, "a")])
    assert star.broken_rules(fine) == []
    assert star.id_uses(fine)._jdf.queryExecution().optimizedPlan().toString().count("Relation [") == 3
    assert star.broken_rules(tables([], [], [])) == []
    assert star.broken_rules(tables([("e",), ("e",)], [("a",), ("b",)], [("e", "a", "b")])) == [event]
    assert star.broken_rules(tables([("e",)], [("a",), ("a",)], [("e", "a", "a")])) == [fighter]
    assert star.broken_rules(tables([("e",), ("b",)], [("a",), ("e",)], [("e", "a", "b"), ("a", "a", None)])) == [no_event, no_loser]
    assert star.broken_rules(tables([("e",)], [("b",)], [("e", "a", "b")])) == [no_winner]
    # An event without an id is none that bouts can refer to.
    assert star.broken_rules(tables([(None,)], [(None,), (None,)], [(None, None, None)])) == [fighter, no_event]


def test_names_move_without_ids_and_give_the_same_ids_everywhere(spark):
    # Made-up names: spaces around them don't count, and a side may have none.
    day = datetime.date(2020, 1, 1)
    bouts = [("e", day, "Ann", "\u00a0Bo ", None), ("e", day, " Ann", "  ", "KO"), ("e", None, None, "", None), ("f", day, "Bo", "Ann", None)]
    tables = star.star_tables(catalogue(spark, bouts + bouts[:1]))

    def sha(text):
        return hashlib.sha256(text.encode()).hexdigest()

    ann, bo = sha("Ann"), sha("Bo")
    assert sorted(map(tuple, tables["fighters"].collect())) == sorted([(ann, "Ann"), (bo, "Bo")])
    on_day = sha("X|e|2020-01-01")
    sides = Counter(tuple(r)[:3] for r in tables["bouts"].collect())
    assert sides == {(on_day, ann, bo): 2, (on_day, ann, None): 1, (sha("X|f|2020-01-01"), bo, ann): 1}
    assert {r.event_id for r in tables["events"].collect()} == {on_day, sha("X|e|"), sha("X|f|2020-01-01")}
    plan = tables["fighters"]._jdf.queryExecution().executedPlan().toString()
    moved = re.findall(r"Exchange hashpartitioning\((.*?), \d+\)", plan)
    assert len(set(moved)) == 1 and re.fullmatch(r"name#\d+", moved[0])
