"""Check transfer network jobs against brute-force results over all pairs of transfer legs."""

from collections import Counter
from pathlib import Path
from random import Random

import pytest

from ledgermart import codes
from ledgermart.network.rank import wallet_transfer_rank
from ledgermart.network.reach import reversal_exposure_hops, wallet_transfer_groups
from ledgermart.operators.graphs import connected_components, nearest_origins
from ledgermart.storage.scratch import CHECKPOINT_DIR
from tests.comparison import assert_same_rows
from tests.made_up import make_df, txn, write_sources


def generate_legs():
    """Return (reference, wallet, type) tuples for simple transfers, overlapping hubs and unmatched legs."""
    choice = Random(3).choice
    txn_types = [codes.SEND_P2P, codes.RECEIVE_P2P]
    legs = [
        (f"r{i}", f"w{choice(range(70))}", txn_type)
        for i in range(45)
        for txn_type in txn_types
    ]
    legs += [
        (f"hub{choice(range(3))}", f"w{choice(range(12))}", choice(txn_types))
        for _ in range(30)
    ]
    legs += [("payroll", "w20", txn_types[0])] + [
        ("payroll", f"staff{i}", txn_types[1]) for i in range(20)
    ]
    legs += [
        (reference, "alone", txn_type)
        for reference in ("own", None)
        for txn_type in txn_types
    ]
    legs += [
        ("r0", None, txn_types[0]),
        (None, "w1", txn_types[0]),
        ("r1", "", txn_types[1]),
    ]
    return legs + legs[:10]


LEGS = generate_legs()
ORIGINS = ["w20", "w3", "w33", "w64", "unconnected"]
EDGE_WEIGHTS = Counter(
    (payer, payee)
    for payer_ref, payer, payer_txn_type in set(LEGS)
    for payee_ref, payee, payee_txn_type in set(LEGS)
    if (payer_txn_type, payee_txn_type) == (codes.SEND_P2P, codes.RECEIVE_P2P)
    if payer_ref == payee_ref
    and payer != payee
    and None not in (payer_ref, payer, payee)
)
WALLETS = sorted({wallet for edge in EDGE_WEIGHTS for wallet in edge})


@pytest.fixture(scope="module")
def network(tmp_path_factory):
    txns = [
        txn(f"leg{i}", txn_type, transactionreference=reference, walletdetailsid=wallet)
        for i, (reference, wallet, txn_type) in enumerate(LEGS)
    ]
    txns += [
        txn(
            f"back{i}",
            codes.SEND_BANK_PAYMENT,
            walletdetailsid=wallet,
            isreversedflag=True,
        )
        for i, wallet in enumerate([*ORIGINS, "w3", None])
    ]
    txns.append(
        txns[0] | {"id": "x", "walletdetailsid": "x", "transactionstatus": codes.FAILED}
    )
    return write_sources(tmp_path_factory.mktemp("network"), txn_dim=txns)


def reference_pagerank(iterations):
    out_weights = Counter()
    for (payer, _), weight in EDGE_WEIGHTS.items():
        out_weights[payer] += weight
    scores = dict.fromkeys(WALLETS, 1 / len(WALLETS))
    for _ in range(iterations):
        dangling_mass = sum(
            score for wallet, score in scores.items() if not out_weights[wallet]
        )
        contribs = dict.fromkeys(WALLETS, dangling_mass / len(WALLETS))
        for (payer, payee), weight in EDGE_WEIGHTS.items():
            contribs[payee] += scores[payer] * weight / out_weights[payer]
        scores = {
            wallet: 0.15 / len(WALLETS) + 0.85 * contrib
            for wallet, contrib in contribs.items()
        }
    in_degrees = Counter(payee for _, payee in EDGE_WEIGHTS)
    return [(wallet, score, in_degrees[wallet]) for wallet, score in scores.items()]


def test_transfer_groups_match_connected_components(spark, network, at_any_size):
    components = {wallet: {wallet} for wallet in WALLETS}
    for payer, payee in EDGE_WEIGHTS:
        merged = components[payer] | components[payee]
        components.update(dict.fromkeys(merged, merged))
    expected = [
        (wallet, min(component), len(component))
        for wallet, component in components.items()
    ]
    assert_same_rows(wallet_transfer_groups(spark, network).collect(), expected)


def test_exposure_hops_match_shortest_paths(spark, network, at_any_size):
    shortest_paths = {origin: (0, origin) for origin in ORIGINS}
    for _ in WALLETS:
        for payer, payee in EDGE_WEIGHTS:
            if payer in shortest_paths:
                path = (shortest_paths[payer][0] + 1, shortest_paths[payer][1])
                shortest_paths[payee] = min(path, shortest_paths.get(payee, path))
    expected = [(wallet, *path) for wallet, path in shortest_paths.items()]
    assert_same_rows(reversal_exposure_hops(spark, network).collect(), expected)


def test_pagerank_matches_reference(spark, network):
    assert_same_rows(
        wallet_transfer_rank(spark, network).collect(), reference_pagerank(20)
    )


def test_pagerank_matches_reference_with_hot_key_splitting(spark, network, as_if_huge):
    assert_same_rows(
        wallet_transfer_rank(spark, network, iterations=3).collect(),
        reference_pagerank(3),
    )


@pytest.mark.parametrize(
    "job", [wallet_transfer_groups, reversal_exposure_hops, wallet_transfer_rank]
)
def test_empty_input_returns_no_rows(spark, tmp_path, job):
    assert job(spark, write_sources(tmp_path)).collect() == []


def test_long_chain_is_fully_traversed(spark):
    nodes = Random(5).sample(range(300), 300)
    edges_df = make_df(
        spark, "src int, dst int, length int", [(*e, 1) for e in zip(nodes, nodes[1:])]
    )
    assert_same_rows(
        connected_components(edges_df).collect(), [(node, 0) for node in nodes]
    )
    distances_df = nearest_origins(edges_df, make_df(spark, "node int", [nodes[:1]]))
    assert_same_rows(
        distances_df.collect(), [(node, i, nodes[0]) for i, node in enumerate(nodes)]
    )


def test_bidirectional_chain_has_bounded_job_and_checkpoint_counts(spark):
    nodes = Random(6).sample(range(1000), 1000)
    pairs = [*zip(nodes, nodes[1:]), *zip(nodes[1:], nodes)]
    edges_df = make_df(
        spark, "src int, dst int, length int", [(*pair, 1) for pair in pairs]
    )
    checkpoint_dir = Path(spark.conf.get(CHECKPOINT_DIR))
    sc = spark.sparkContext
    existing_checkpoints = set(checkpoint_dir.glob("*/temporary-*"))
    sc.setLocalProperty("spark.jobGroup.id", "chain")
    distances_df = nearest_origins(
        edges_df, make_df(spark, "node int", [nodes[:1], nodes[10:11]])
    )
    sc.setLocalProperty("spark.jobGroup.id", None)
    shortest_paths = (min((i, nodes[0]), (abs(i - 10), nodes[10])) for i in range(1000))
    assert_same_rows(
        distances_df.collect(),
        [(node, *path) for node, path in zip(nodes, shortest_paths)],
    )
    assert len(sc.statusTracker().getJobIdsForGroup("chain")) < 250
    assert len(set(checkpoint_dir.glob("*/temporary-*")) - existing_checkpoints) == 2


def test_payers_are_deduplicated_across_overlapping_references(spark, tmp_path):
    sample = Random(8).sample
    wallets_by_ref = {
        ref: (sample(range(60), 9), sample(range(60), 9)) for ref in range(25)
    }
    txns = [
        txn(
            f"{ref}{txn_type}{wallet}",
            txn_type,
            transactionreference=f"r{ref}",
            walletdetailsid=str(wallet),
        )
        for ref, wallets in wallets_by_ref.items()
        for txn_type, side in zip((codes.SEND_P2P, codes.RECEIVE_P2P), wallets)
        for wallet in side
    ]
    pairs = {
        (a, b)
        for payers, payees in wallets_by_ref.values()
        for a in payers
        for b in payees
        if a != b
    }
    ranked_df = wallet_transfer_rank(
        spark, write_sources(tmp_path, txn_dim=txns), iterations=0
    )
    payer_counts = Counter(
        {int(row.walletid): row.payers for row in ranked_df.collect()}
    )
    assert payer_counts == Counter(payee for _, payee in pairs)
