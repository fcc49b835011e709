"""States saved as changes since the last snapshot come back whole."""

import datetime as dt

from halfstep import schemas, session
from halfstep.operators import snapshot_chain as chain
from halfstep.operators import snapshots

NAN = float("nan")
FIRST = [("a", True, "pump", True, "C", 1, True, 2.0, 5), ("b", True, None, False, None, 2, False, None, None), ("c", False, None, None, None, None, True, NAN, 3)]
SECOND = [("a", True, "pump", True, "C", 1, True, 2.5, 9), ("c", False, None, None, None, None, True, NAN, 3), ("d", True, "fan", True, "", 8, False, None, None)]


def rows(frame):
    return sorted(map(str, frame.select(schemas.STATE_COLUMNS).collect()))


def test_chain_of_changes_gives_every_state(spark):
    store = session.scratch_path(spark, "chain")
    states = [spark.createDataFrame(s, schemas.STATE_SCHEMA) for s in (FIRST, SECOND, SECOND, [])]
    ids = []
    for k, state in enumerate(states):
        ids.append(chain.save(spark, store, state, chain.Night(dt.date(2026, 3, 2 + k), 10 * k), ids[-1] if ids else None))
    assert [rows(chain.load(spark, store, i)) for i in ids] == [rows(s) for s in states]
    # The NaN of c and everything of the third night is unchanged; b goes, then all the others.
    found = {(r.day.day, r.id, r.removed) for r in chain.history(spark, store).collect()}
    assert found == {(2, "a", False), (2, "b", False), (2, "c", False), (3, "a", False), (3, "b", True), (3, "d", False),
                     (5, "a", True), (5, "c", True), (5, "d", True)}

    full = chain.merge(spark, store, ids[1])
    assert full["source_mark"] == 10 and rows(snapshots.load(spark, store, full["snapshot_id"])[0]) == rows(states[1])
    later = chain.save(spark, store, states[0], chain.Night(dt.date(2026, 3, 9), 99), full["snapshot_id"])
    assert rows(chain.load(spark, store, later)) == rows(states[0])
