"""Parent-chain resolution by pointer jumping equals a plain walk up each chain."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from crmscope.operators import hierarchy


def walk(parents: dict[str, str | None]):
    out = {}
    for start in parents:
        path, seen, cur = [start], {start}, start
        while True:
            p = parents.get(cur)
            if p is None or p == "" or p not in parents:
                out[start] = (cur, len(path) - 1, ">".join(path))
                break
            if p in seen:
                out[start] = (None, None, None)
                break
            seen.add(p)
            path.append(p)
            cur = p
    return out


forests = st.integers(min_value=1, max_value=40).flatmap(
    lambda n: st.lists(
        st.one_of(st.none(), st.just(""), st.just("zz"), st.integers(0, n - 1).map(lambda i: f"a{i:02d}")),
        min_size=n, max_size=n,
    )
)


@settings(max_examples=6, deadline=None)
@given(forests)
def test_pointer_jumping_equals_walk(spark, parent_list):
    parents = {f"a{i:02d}": p for i, p in enumerate(parent_list)}
    accounts = spark.createDataFrame(list(parents.items()), "Id string, ParentId string")
    got = {r["account_id"]: (r["top_id"], r["depth"], r["path"]) for r in hierarchy.account_hierarchy(accounts).collect()}
    assert got == walk(parents)
