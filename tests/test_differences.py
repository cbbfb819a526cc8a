"""Tests that diffing two table versions shuffles no more rows than necessary."""

from tellerline.operators.differences import changed_rows
from tellerline.sources.books import Books
from tellerline.sources.tables import LEDGER
from tests.building import frame, write_bank
from tests.comparing import collect_sorted


def ledger(*keys):
    return [{"transaction_id": key, "amount": 1} for key in keys]


def test_each_version_is_shuffled_once(spark, capsys):
    before_df = frame(spark, LEDGER, ledger(1, 1, 2))
    after_df = frame(spark, LEDGER, ledger(2, 3, 3))
    changes_df = changed_rows(before_df, after_df, LEDGER)
    changes_df.explain()
    assert capsys.readouterr().out.count("Exchange") == 2
    assert collect_sorted(changes_df, "row_key", "change") == [
        ("1", "delete"),
        ("3", "insert"),
    ]


def test_log_diff_starts_at_lowest_appended_key(spark, tmp_path, target):
    store = Books(
        spark, write_bank(tmp_path / "bank", {LEDGER: ledger(1, 2, 5)}), target
    )

    def collect_version_keys():
        return [collect_sorted(df, LEDGER.key) for df in store.log_versions(LEDGER)]

    assert collect_version_keys() == [[], []]
    store.run(
        "post", lambda step: step.append(LEDGER, frame(spark, LEDGER, ledger(4, 6)))
    )
    assert collect_version_keys() == [[(5,)], [(4,), (5,), (6,)]]
    store.run(
        "rewrite", lambda step: step.replace(LEDGER, frame(spark, LEDGER, ledger(6)))
    )
    assert collect_version_keys() == [[(1,), (2,), (5,)], [(6,)]]
