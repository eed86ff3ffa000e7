"""Tests that a smoothing sweep shuffles documents and counts once for any number of alphas."""

from tests.traffic import measure_bytes_written, make_long_tailed_corpus
from wordvote.operators.validation import smoothing_sweep


def test_bytes_written_do_not_grow_with_number_of_alphas(
    spark, table, broadcast_budget
):
    broadcast_budget(20_000)
    train_df, test_df = (
        table(make_long_tailed_corpus(3, 2000, seed)) for seed in (0, 1)
    )
    single_alpha_bytes, multi_alpha_bytes = (
        measure_bytes_written(
            spark, lambda alphas=alphas: smoothing_sweep(train_df, test_df, alphas)
        )
        for alphas in ([1], [0.01, 0.1, 0.5, 1, 2])
    )
    assert multi_alpha_bytes < 1.1 * single_alpha_bytes
