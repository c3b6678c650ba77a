import random
from itertools import product

from crosstally.plans import lineage
from crosstally.sources import schemas
from tests.builders import (
    NOON,
    POLICIES,
    row_multiset,
    build,
    make_sql_diff,
    flagged_change,
    model,
    result,
    table,
)


def make_builds_df(*graphs):
    return table(
        schemas.BUILDS,
        [build(build_id, models) for build_id, models in enumerate(graphs)],
    )


def test_edges_parse_list_and_dict_refs_in_order_of_appearance():
    refs = [
        ["b", "ignored"],
        {"name": "gone"},
        {"name": "b"},
        [],
        [None],
        {"name": ""},
        {},
        None,
        "text",
        ["a"],
    ]
    child = {**model("a", sources=["erp.x", "b", "erp.x"]), "refs": refs}
    parent = {**model("b"), "refs": None, "sources": None}
    assert row_multiset(
        lineage.edges(make_builds_df([child, parent])).drop("build_id")
    ) == row_multiset(
        [
            ("a", "source", "erp.x", 1, False),
            ("a", "source", "b", 2, False),
            ("a", "ref", "b", 1, True),
            ("a", "ref", "gone", 2, False),
            ("a", "ref", "a", 3, True),
        ]
    )


def test_transitive_closure_and_build_order_match_brute_force_on_random_graphs():
    rng, names = random.Random(5), list("abcdefg")
    graphs = [
        {name: rng.sample([*names, "gone"], rng.choice([0, 0, 1, 2])) for name in names}
        for _ in range(25)
    ]
    expected_closure, expected_order = [], []
    for build_id, parents in enumerate(graphs):
        distance = {(child, parent): 1 for child in names for parent in parents[child]}
        for via, child, parent in product(names, names, [*names, "gone"]):
            if (child, via) in distance and (via, parent) in distance:
                path_length = distance[child, via] + distance[via, parent]
                distance[child, parent] = min(
                    distance.get((child, parent), path_length), path_length
                )
        expected_closure += [
            (build_id, child, "ref", parent, hops)
            for (child, parent), hops in distance.items()
        ]

        depth = dict.fromkeys(names, 0)
        for _ in names:
            depth = {
                name: max(
                    (depth[ref] + 1 for ref in parents[name] if ref in depth), default=0
                )
                for name in names
            }
        for name in names:
            topological_level = depth[name] if depth[name] < len(names) else None
            expected_order.append(
                (
                    build_id,
                    name,
                    topological_level,
                    (name, name) in distance,
                    parents[name].count("gone"),
                )
            )

    builds_df = make_builds_df(
        *([model(name, refs) for name, refs in graph.items()] for graph in graphs)
    )
    assert row_multiset(lineage.transitive_closure(builds_df)) == row_multiset(
        expected_closure
    )
    assert row_multiset(lineage.build_order(builds_df)) == row_multiset(expected_order)


def test_transitive_closure_has_no_depth_limit():
    chain = [
        model("m0", sources=["erp.x"]),
        *(model(f"m{n}", [f"m{n - 1}"]) for n in range(1, 400)),
    ]
    closure_df = lineage.transitive_closure(make_builds_df(chain))
    assert closure_df.count() == 400 * 401 // 2
    assert closure_df.orderBy("distance", ascending=False).first() == (
        0,
        "m399",
        "source",
        "erp.x",
        400,
    )


def test_blast_radius_and_root_causes():
    refs = {
        "z": [],
        "y": [],
        "mid": ["z", "y", "gone"],
        "serve_a": ["mid"],
        "alone": ["gone"],
    }
    builds_df = make_builds_df([model(*entry) for entry in refs.items()])
    changes_df = table(
        schemas.CHANGES,
        [
            ("r", 0, NOON, make_sql_diff("z", "y", "gone")),
            ("lost", None, NOON, make_sql_diff("z")),
        ],
    )
    assert row_multiset(
        lineage.blast_radius(changes_df, builds_df).drop("run_id")
    ) == row_multiset(
        [
            ("z", 0, "z", False),
            ("y", 0, "y", False),
            ("mid", 1, "y", False),
            ("serve_a", 2, "y", True),
        ]
    )
    flags = [
        flagged_change("r", table_pair=f"a -> b -> {name}")
        for name in ("z", "serve_a", "alone", "gone")
    ]
    assert row_multiset(
        lineage.root_causes(
            table(schemas.HISTORY, flags * 2), changes_df, builds_df
        ).drop("run_id")
    ) == row_multiset(
        [("z", 0, "z", True), ("serve_a", 1, "z", True), ("alone", 0, "alone", False)]
    )


def test_check_covers_its_target_and_all_upstream_models():
    current_models = [
        model("base"),
        model("mid", ["base", "top"]),
        model("top", ["mid"]),
        model("aside", ["base"]),
    ]
    results = [result(table_pair="x -> mid -> top", metric=metric) for metric in "aab"]
    ignored_results = [
        result(table_pair="aside"),
        flagged_change("c", table_pair="x -> aside"),
    ]
    history_df = table(schemas.HISTORY, results + ignored_results)
    coverage_df = lineage.check_coverage(
        make_builds_df([model("old")], current_models), history_df, POLICIES
    )
    assert row_multiset(
        coverage_df.filter("environment = 'dev'").drop(
            "project", "build_id", "environment"
        )
    ) == row_multiset(
        [
            ("top", 2, NOON, 0, "direct"),
            ("mid", 0, None, 1, "downstream"),
            ("base", 0, None, 1, "downstream"),
            ("aside", 0, None, 0, "none"),
        ]
    )
    assert row_multiset(
        coverage_df.filter("environment = 'prd'").select("coverage")
    ) == {("none",): 4}
