"""The table of runs still to come against plain Python."""

import random
from collections import defaultdict
from itertools import combinations_with_replacement

import brute_force as bf
import numpy as np
import pytest

from matchlake.plans import par_scores
from matchlake.sources import landing, tables


def test_fit_equals_the_best_of_all_corners():
    # A cell's fitted value is the greatest, over all corners that hold it, of
    # the least mean of that corner without a smaller one.
    rng = random.Random(3)
    for _ in range(60):
        shape = rng.randint(1, 4), rng.randint(1, 4)
        count = np.array([[rng.choice([0, 1, 1, 2, 9]) for _ in range(shape[1])] for _ in range(shape[0])])
        total = count * np.array([[rng.randint(0, 6) for _ in range(shape[1])] for _ in range(shape[0])])
        corners = [np.arange(shape[1]) < np.array(cut)[:, None] for cut in
                   combinations_with_replacement(range(shape[1], -1, -1), shape[0])]
        got = par_scores.falling_means(count, total)
        assert np.isnan(got[count == 0]).all()
        for cell in zip(*np.nonzero(count)):
            mean = lambda cells: total[cells].sum() / count[cells].sum()
            best = max(min(mean(with_it & ~without) for without in corners if not without[cell])
                       for with_it in corners if with_it[cell])
            assert got[cell] == pytest.approx(best)


def test_states_and_order_on_stored_matches(spark, sf001):
    landings = tables.landings(spark, sf001)
    _, usable = bf.classify(landings.toPandas())
    kind = {fid: doc["info"].get("match_type") for _, fid, doc in usable}
    overs = defaultdict(lambda: defaultdict(lambda: [0, 0]))
    for _, fid, _, _, innings, _, over, _, d in bf.delivery_rows_common(usable):
        if innings == 1 and kind[fid] is not None:
            overs[fid][over][0] += d["runs"]["total"]
            overs[fid][over][1] += sum(k not in bf.NOT_OUT for k, _, _ in bf.dismissals(d))
    expected = defaultdict(list)
    for fid, own in overs.items():
        left, lost = sum(runs for runs, _ in own.values()), 0
        for over in sorted(own):
            left, lost = left - own[over][0], lost + own[over][1]
            expected[kind[fid], over, lost].append(left)

    got = par_scores.runs_still_to_come(landing.usable_documents(landings)).collect()
    assert {(r.match_type, r.over_no, r.wickets): (r.observations, pytest.approx(r.mean_runs))
            for r in got} == {k: (len(v), np.mean(v)) for k, v in expected.items()}
    for a in got:
        for b in got:
            if a.match_type == b.match_type and a.over_no <= b.over_no and a.wickets <= b.wickets:
                assert a.expected_runs >= b.expected_runs
    weigh = lambda value: sum(value(r) * r.observations for r in got)
    assert weigh(lambda r: r.expected_runs) == pytest.approx(weigh(lambda r: r.mean_runs))


def test_no_documents_give_an_empty_table(spark, sf001):
    docs = landing.usable_documents(tables.landings(spark, sf001).limit(0))
    assert par_scores.runs_still_to_come(docs).collect() == []
