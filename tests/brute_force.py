"""Plain-Python versions of the document jobs, written from their
definitions with loops over json.loads, to check the Spark plans against."""

from __future__ import annotations

import json
import re
from collections import defaultdict

import pandas as pd

DIGITS = re.compile(r"[0-9]+")
NOT_BOWLER = {"run out", "retired hurt", "retired out", "retired not out", "obstructing the field"}
NOT_OUT = {"retired hurt", "retired not out"}


def g(obj, *path):
    for p in path:
        if isinstance(obj, dict):
            obj = obj.get(p)
        elif isinstance(obj, list) and isinstance(p, int):
            obj = obj[p] if 0 <= p < len(obj) else None
        else:
            return None
    return obj


def s(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    return json.dumps(v) if isinstance(v, (dict, list)) else str(v)


def i(v):
    return v if isinstance(v, int) and not isinstance(v, bool) else None


def chosen(landings: pd.DataFrame) -> dict[str, dict]:
    best = {}
    for r in landings.itertuples(index=False):
        key = (r.modified_at, r.content)
        if r.file_name not in best or key > best[r.file_name][0]:
            best[r.file_name] = (key, r)
    return {k: v[1] for k, v in best.items()}


def classify(landings: pd.DataFrame):
    """(rejected rows, usable list of (file_name, file_id, doc))."""
    rejected, usable = [], []
    for name, r in chosen(landings).items():
        if not name.endswith(".json") or r.content == "":
            continue
        stem = name[:-5]
        if not DIGITS.fullmatch(stem):
            rejected.append((name, r.modified_at, "bad_name"))
            continue
        try:
            doc = json.loads(r.content)
        except ValueError:
            doc = None
        if not isinstance(doc, dict):
            rejected.append((name, r.modified_at, "bad_json"))
            continue
        innings = doc.get("innings") if isinstance(doc.get("innings"), list) else []
        dels = [d for inn in innings for ov in (g(inn, "overs") or []) for d in (g(ov, "deliveries") or [])]
        if not dels:
            rejected.append((name, r.modified_at, "no_deliveries"))
            continue
        bad = any(g(inn, "team") is None for inn in innings) or any(
            g(d, "batter") is None or g(d, "bowler") is None or g(d, "non_striker") is None
            or i(g(d, "runs", "batter")) is None or i(g(d, "runs", "total")) is None for d in dels)
        if bad:
            rejected.append((name, r.modified_at, "bad_delivery"))
            continue
        usable.append((name, int(stem), doc))
    return rejected, sorted(usable, key=lambda u: u[1])


def positioned(doc):
    seq = 0
    for n_inn, inn in enumerate(doc.get("innings") or [], start=1):
        for n_ov, ov in enumerate(g(inn, "overs") or [], start=1):
            for n_b, d in enumerate(g(ov, "deliveries") or [], start=1):
                seq += 1
                yield seq, n_inn, g(inn, "team"), n_ov, n_b, d


def over_label(o):
    if o <= 20:
        return str(o)
    if o <= 28:
        return f"{o - 20}.0"
    return f"{o - 20}."


def dismissals(d):
    w = g(d, "wickets")
    if isinstance(w, list) and w:
        return [(g(x, "kind"), g(x, "player_out"), [g(f, "name") for f in (g(x, "fielders") or [])])
                for x in w]
    if g(d, "kind") is not None:
        return [(g(d, "kind"), g(d, "player_out"), [])]
    return []


def extras_of(d):
    e = g(d, "extras")
    return e if isinstance(e, dict) else {}


def fills(usable):
    prev_num = prev_city = None
    out = {}
    for name, fid, doc in usable:
        num = i(g(doc, "info", "event", "match_number"))
        city = s(g(doc, "info", "city"))
        fnum = num if num is not None else (prev_num + 1 if prev_num is not None else None)
        fcity = city if city is not None else prev_city
        out[fid] = (fnum, num is None and fnum is not None, fcity, city is None and fcity is not None)
        prev_num, prev_city = fnum, fcity
    return out


def deliveries_full(usable):
    f = fills(usable)
    rows = []
    for name, fid, doc in usable:
        info = doc.get("info") or {}
        for seq, _, team, _, _, d in positioned(doc):
            e = extras_of(d)
            w0 = g(d, "wickets", 0) if isinstance(g(d, "wickets"), list) else None
            rows.append(dict(
                file_id=fid, delivery_seq=seq, match_number=f[fid][0], season=s(g(info, "season")),
                city=f[fid][2], venue=g(info, "venue"), gender=g(info, "gender"),
                umpires=",".join(g(info, "officials", "umpires") or []),
                winner=g(info, "outcome", "winner") if g(info, "outcome", "winner") is not None
                else g(info, "outcome", "result"),
                player_of_match=",".join(g(info, "player_of_match") or []),
                match_type=g(info, "match_type"), toss_winner=g(info, "toss", "winner"),
                toss_decision=g(info, "toss", "decision"), teams=",".join(g(info, "teams") or []),
                team=team, over=over_label((seq - 1) // 6 + 1), ballno=(seq - 1) % 6 + 1,
                batter=d["batter"], bowler=d["bowler"], non_striker=d["non_striker"],
                runs_batter=d["runs"]["batter"], runs_extras=sum(v or 0 for v in e.values()),
                legbyes=e.get("legbyes") or 0, wides=e.get("wides") or 0,
                noballs=e.get("noballs") or 0, byes=e.get("byes") or 0,
                kind=g(w0, "kind") if g(w0, "kind") is not None else "-",
                player_out=g(w0, "player_out") if g(w0, "player_out") is not None else "-",
                fielders="-".join(x for x in (g(f_, "name") for f_ in (g(w0, "fielders") or [])) if x is not None),
                runs_total=d["runs"]["total"]))
    return pd.DataFrame(rows)


def delivery_rows_common(usable):
    for name, fid, doc in usable:
        for seq, inn_no, team, ov, b, d in positioned(doc):
            yield name, fid, doc, seq, inn_no, team, ov, b, d


def innings_totals(usable):
    acc = defaultdict(lambda: [None, 0, 0, 0, 0, 0])
    for _, fid, _, _, inn, team, _, _, d in delivery_rows_common(usable):
        a = acc[(fid, inn)]
        e = extras_of(d)
        a[0] = team
        a[1] += d["runs"]["total"]
        a[2] += sum(1 for k, _, _ in dismissals(d) if k not in NOT_OUT)
        a[3] += 1
        a[4] += 0 if ("wides" in e or "noballs" in e) else 1
        a[5] += sum(v or 0 for v in e.values())
    return pd.DataFrame([(f, n, *v) for (f, n), v in acc.items()],
                        columns=["file_id", "innings_no", "team", "runs", "wickets", "deliveries",
                                 "legal_balls", "extras"])


def running_score(usable):
    rows, state = [], {}
    for _, fid, _, seq, inn, _, _, _, d in delivery_rows_common(usable):
        st = state.setdefault((fid, inn), [0, 0, 0, 0])
        e = extras_of(d)
        st[0] += 1
        st[1] += d["runs"]["total"]
        st[2] += len(dismissals(d))
        st[3] += 0 if ("wides" in e or "noballs" in e) else 1
        rows.append((fid, seq, inn, *st))
    return pd.DataFrame(rows, columns=["file_id", "delivery_seq", "innings_no", "ball_in_innings",
                                       "runs_so_far", "wickets_so_far", "legal_balls_so_far"])


def partnerships(usable):
    acc, state = {}, {}
    for _, fid, _, seq, inn, _, _, _, d in delivery_rows_common(usable):
        before = state.get((fid, inn), 0)
        p = before + 1
        n = len(dismissals(d))
        state[(fid, inn)] = before + n
        a = acc.setdefault((fid, inn, p), [0, 0, False])
        a[0] += d["runs"]["total"]
        a[1] += 1
        a[2] = n > 0
    return pd.DataFrame([(*k, *v) for k, v in acc.items()],
                        columns=["file_id", "innings_no", "partnership_no", "runs", "deliveries",
                                 "ended_by_dismissal"])


def bowling_figures(usable):
    overs = defaultdict(set)
    per = defaultdict(lambda: [0, 0, 0, 0, 0])
    per_over = defaultdict(lambda: [0, 0])
    for _, fid, _, _, inn, _, ov, _, d in delivery_rows_common(usable):
        e = extras_of(d)
        legal = not ("wides" in e or "noballs" in e)
        conceded = d["runs"]["batter"] + (e.get("wides") or 0) + (e.get("noballs") or 0)
        key = (fid, inn, d["bowler"])
        a = per[key]
        a[0] += 1 if legal else 0
        a[1] += conceded
        a[2] += sum(1 for k, _, _ in dismissals(d) if k not in NOT_BOWLER)
        a[3] += 1 if "wides" in e else 0
        a[4] += 1 if "noballs" in e else 0
        overs[(fid, inn, ov)].add(d["bowler"])
        po = per_over[(fid, inn, ov)]
        po[0] += 1 if legal else 0
        po[1] += conceded
    maidens = defaultdict(int)
    for (fid, inn, ov), bowlers in overs.items():
        po = per_over[(fid, inn, ov)]
        if len(bowlers) == 1 and po[0] >= 6 and po[1] == 0:
            maidens[(fid, inn, next(iter(bowlers)))] += 1
    return pd.DataFrame([(*k, *v, maidens.get(k, 0)) for k, v in per.items()],
                        columns=["file_id", "innings_no", "bowler", "balls", "runs_conceded",
                                 "wickets", "wides", "noballs", "maidens"])


def rejected_frame(rejected):
    return pd.DataFrame(rejected, columns=["file_name", "modified_at", "reason"])
