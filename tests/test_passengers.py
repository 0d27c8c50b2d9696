import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallyhouse.operators.bootstrap import (
    BLOCK_VALUES,
    bootstrap_mean_interval,
    resample_block,
)
from tallyhouse.operators.frames import head_rows
from tallyhouse.operators.logistic import fit_logistic
from tallyhouse.plans.passengers import sql
from tallyhouse.plans.passengers.cohorts import (
    ERROR_BAR_BREAKDOWNS,
    cohort_bootstrap_intervals,
    cohort_report_error_bars,
    write_cohort_report,
)
from tallyhouse.plans.passengers.inference import load_with_inferred_schema
from tallyhouse.plans.passengers.loading import (
    load_passengers,
    parse_passengers,
    read_passenger_folder,
)
from tallyhouse.plans.passengers.models import (
    predict_survival,
    score_survival,
    survival_logistic_fit,
    survival_prediction,
)
from tallyhouse.plans.passengers.register import preview
from tallyhouse.sources.journal import Journal
from tallyhouse.sources.tables import PASSENGERS
from tests.awkward import PASSENGER_CSV_TEXTS
from tests.support import assert_matches_sql, assert_same_rows, collect_rows, run_sql


def labelled(data_dir):
    columns, rows = run_sql(
        f"WITH {sql.labelled()} FROM labelled ORDER BY row_id", data_dir
    )
    return pd.DataFrame(rows, columns=columns)


def folder_of(spark, input_dir, *csv_texts):
    input_dir.mkdir()
    for i, text in enumerate(csv_texts):
        (input_dir / f"list{i}.csv").write_text(text)
    (input_dir / "notes.txt").write_text("not\na list")
    return read_passenger_folder(spark, str(input_dir))


def test_cohort_report_matches_known_values(spark, tmp_path):
    report_df = write_cohort_report(
        folder_of(spark, tmp_path / "in", PASSENGER_CSV_TEXTS[2], ""),
        str(tmp_path / "out"),
    )
    ports_df = report_df.where("breakdown = 'port_ordered'").select(
        "position", "x", "mean"
    )
    assert_same_rows(ports_df.collect(), [(1, "S", 0.5), (2, "C", 1.0), (3, "Q", 0.0)])
    profile = {
        row.column_name: row
        for row in Journal(spark, tmp_path / "out").read("profile").collect()
    }
    assert len(profile) == 10
    assert profile["age"][2:] == ("float", 7, 6, 0.5, 60.0)


def test_load_is_idempotent_for_records_and_bad_cells(spark, tmp_path):
    files_df = folder_of(spark, tmp_path / "in", "", "Age,Pclass\nold,1.0\n4,1.5\n")
    for _ in range(2):
        load_passengers(files_df, str(tmp_path / "out"))
    journal = Journal(spark, tmp_path / "out")
    assert_same_rows(
        journal.read("passengers").select("age", "pclass").collect(),
        [(None, 1), (4.0, None)],
    )
    bad_cells = journal.read("bad_cells").drop("list_id").collect()
    assert_same_rows(
        bad_cells, [("list1.csv", 1, "Age", "old"), ("list1.csv", 2, "Pclass", "1.5")]
    )


def test_large_csv_is_read_in_chunks_with_consecutive_record_numbers(spark, tmp_path):
    name = "x" * 500 + "\n" + "é" * 500
    csv_text = "Pclass,Name\n" + "".join(
        f'{record_no},"{name}"\n' for record_no in range(1, 10_001)
    )
    files_df = folder_of(spark, tmp_path / "in", csv_text)
    assert files_df.where("file_name = 'list0.csv'").count() == 3
    records_df = parse_passengers(files_df).select(
        "record_no", "pclass", F.col("full_name") == name
    )
    assert_same_rows(
        collect_rows(records_df),
        [(record_no, record_no, True) for record_no in range(1, 10_001)],
    )


@pytest.mark.parametrize(("start", "stop"), [(3, 8), (890, 2000), (4, 4)])
def test_preview_slices_rows_and_selects_by_name_or_index(
    spark, awkward, awkward_dir, either_route, start, stop
):
    preview_df = preview(
        PASSENGERS.read(spark, awkward_dir), [0, "sex", 1], start, stop
    )
    indexed_rows = list(enumerate(sorted(awkward[PASSENGERS])))[start:stop]
    assert_same_rows(
        preview_df.collect(),
        [(i, i < 5, row[0], row[4], row[1]) for i, row in indexed_rows],
    )


def test_head_rows_returns_first_five_in_order(spark):
    assert [
        row.id for row in head_rows(spark.range(100), [F.desc("id")]).collect()
    ] == [99, 98, 97, 96, 95]


def assert_plausible_confidence_interval(row, values):
    assert (row.n, row.mean) == (len(values), pytest.approx(values.mean()))
    assert values.min() <= row.ci_low <= row.ci_high <= values.max()
    if len(values) >= 100:
        std_error = values.std() / np.sqrt(len(values))
        expected = values.mean() - 1.96 * std_error, values.mean() + 1.96 * std_error
        assert (row.ci_low, row.ci_high) == pytest.approx(
            expected, abs=0.4 * std_error + np.ptp(values) / len(values)
        )


def test_cohort_bootstrap_intervals(spark, data_dir):
    passengers = labelled(data_dir).astype({"pclass": "Int64"}).assign(no_hue="")
    cohorts = {}
    for breakdown in ERROR_BAR_BREAKDOWNS:
        non_null_rows = passengers.dropna(subset=breakdown.measure)
        for (x, hue), group in non_null_rows.groupby(
            [breakdown.x, breakdown.hue or "no_hue"]
        ):
            cohorts[breakdown.name, str(x), hue] = group[breakdown.measure].to_numpy()
    intervals = cohort_bootstrap_intervals(spark, data_dir).collect()
    assert len(intervals) == len(cohorts)
    for row in intervals:
        assert_plausible_confidence_interval(row, cohorts[row[:3]])


def test_cohort_report_error_bars(spark, data_dir):
    report_df = cohort_report_error_bars(spark, data_dir)
    assert_matches_sql(report_df.drop("ci_low", "ci_high"), sql.COHORT_REPORT, data_dir)
    query = f"SELECT embarked, list(survived) FROM ({sql.PASSENGER_CSV_LOAD}) WHERE survived IS NOT NULL GROUP BY 1"
    outcomes_by_port = dict(run_sql(query, data_dir)[1])
    port_rows = report_df.where("breakdown IN ('port', 'port_ordered')").collect()
    assert port_rows
    for row in port_rows:
        assert_plausible_confidence_interval(row, np.array(outcomes_by_port[row.x]))


def test_multi_block_bootstrap_depends_on_seed_but_not_row_order(spark, either_route):
    values = np.random.default_rng(4).exponential(size=5 * BLOCK_VALUES)

    def compute_interval(sample, n_partitions, seed):
        df = spark.createDataFrame(
            [("all", value) for value in sample.tolist()], "cohort string, value double"
        )
        return bootstrap_mean_interval(
            df.repartition(n_partitions), "value", ["cohort"], seed=seed
        ).first()

    baseline = compute_interval(values, 1, seed=1)
    assert_plausible_confidence_interval(baseline, values)
    assert_same_rows([compute_interval(values[::-1], 7, seed=1)], [baseline], rel=1e-12)
    assert compute_interval(values, 1, seed=2).ci_low != pytest.approx(
        baseline.ci_low, rel=1e-9
    )


@pytest.mark.parametrize("n_blocks", [1, 2, 7])
def test_each_resample_draws_exactly_n_values_across_blocks(n_blocks):
    counts = np.random.default_rng(0).integers(1, 4, 3000)
    n = int(counts.sum())
    blocks = np.array_split(counts, n_blocks)
    draw_counts = []
    for block, end_offset in zip(
        blocks, np.cumsum([block.sum() for block in blocks]).tolist()
    ):
        histogram = pa.StructArray.from_arrays(
            [np.ones(len(block)), block], ["value", "copies"]
        )
        draw_counts.append(
            resample_block(histogram, end_offset, n, seed=-5, resamples=2000)
            .field("drawn")
            .to_numpy()
        )
        block_fraction = block.sum() / n
        assert draw_counts[-1].mean() == pytest.approx(n * block_fraction, rel=0.005)
        assert draw_counts[-1].var() == pytest.approx(
            n * block_fraction * (1 - block_fraction), rel=0.15
        )
    assert set(sum(draw_counts)) == {n}


def test_logistic_fit_converges_with_many_features(spark, either_route):
    features = {
        f"t{bit}": F.getbit(F.xxhash64("id"), F.lit(bit)) == 1 for bit in range(16)
    }
    is_positive = F.pmod(F.hash("id"), 10) < 4 + features["t3"].cast("int")
    df = spark.range(0, 2000, 1, 2).withColumn("y", is_positive.cast("int"))
    coefficients = np.array(
        list(fit_logistic(df, "y", features, penalty=0.0).coefficients.values())
    )
    data = np.array(df.select("y", F.lit(1), *features.values()).collect(), float)
    labels, design_matrix = data[:, 0], data[:, 1:]
    assert (
        np.abs(
            design_matrix.T @ (1 / (1 + np.exp(-design_matrix @ coefficients)) - labels)
        ).max()
        < 1e-6
    )


def test_load_uses_per_file_inferred_schema_or_explicit_schema(
    spark, tmp_path, long_files
):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.csv").write_text(
        'n,ok,note\n9007199254740993,TRUE,"two\nlines"\n -2 ,NA,7\n'
    )
    (tmp_path / "in" / "b.csv").write_text("n\n1.5\n-INF\n")
    files_df = read_passenger_folder(spark, str(tmp_path / "in"))

    def load_profile_and_values(schema):
        profile_df = load_with_inferred_schema(
            files_df, str(tmp_path / "out"), schema
        ).select("column_name", "column_type", "smallest")
        value_rows = Journal(spark, tmp_path / "out").read("values").collect()
        return set(map(tuple, profile_df.collect())), {
            value for row in value_rows for value in row[4:]
        } - {None}

    assert load_profile_and_values(None) == (
        {
            ("n", "integer", -2.0),
            ("ok", "boolean", None),
            ("note", "text", None),
            ("n", "float", 1.5),
        },
        {9007199254740993, -2, True, "two\nlines", "7", 1.5, -np.inf},
    )
    assert load_profile_and_values({"note": "integer"}) == (
        {("n", "text", None), ("ok", "text", None), ("note", "integer", 7.0)},
        {"9007199254740993", " -2 ", "TRUE", "two\nlines", 7, "1.5", "-INF"},
    )


def test_logistic_fit_has_zero_penalised_loss_gradient(spark, data_dir):
    passengers = labelled(data_dir).query("survived in (0, 1)")
    is_child = passengers.age < 12
    design_matrix = pd.DataFrame(
        {
            "intercept": True,
            "child": is_child,
            "woman": (passengers.sex == "female") & ~is_child,
            "class_2": passengers.pclass == 2,
            "class_3": passengers.pclass == 3,
            "with_family": passengers.sibsp + passengers.parch > 0,
            "port_c": passengers.embarked == "C",
            "port_q": passengers.embarked == "Q",
        }
    ).astype(float)
    fit = survival_logistic_fit(spark, data_dir).toPandas().set_index("term")
    assert sorted(fit.index) == sorted(design_matrix.columns) and set(fit.n) == {
        len(passengers)
    }
    probabilities = 1 / (1 + np.exp(-design_matrix @ fit.coefficient))
    gradient = design_matrix.T @ (
        probabilities - passengers.survived
    ) + fit.coefficient * (fit.index != "intercept")
    assert gradient.abs().max() < 1e-6
    assert np.allclose(fit.odds_ratio, np.exp(fit.coefficient))


def test_logistic_fit_handles_single_class_and_perfect_separation(spark):
    df = spark.range(2_000_000).withColumn(
        "outcome", (F.col("id") < 1_000_000).cast("int")
    )
    perfect_predictor = {"telltale": F.col("outcome") == 1}
    assert fit_logistic(df.where("outcome = 1"), "outcome", perfect_predictor) is None
    intercept, slope = fit_logistic(
        df, "outcome", perfect_predictor
    ).coefficients.values()
    assert (
        slope
        == pytest.approx(-2 * intercept)
        == pytest.approx(1_000_000 / (1 + np.exp(-intercept)))
    )


def test_predictions_cover_all_passengers(spark, data_dir):
    predictions = survival_prediction(spark, data_dir).toPandas()
    scored = labelled(data_dir).merge(predictions, "outer", "row_id", validate="1:1")
    expected_folds = np.select(
        [~scored.survived.isin([0, 1]), scored.row_id % 5 == 0],
        ["unlabelled", "test"],
        "train",
    )
    assert (scored.fold == expected_folds).all()
    assert scored.probability.between(0, 1, inclusive="neither").all()
    assert (scored.predicted == (scored.probability >= 0.5)).all()


def test_saved_model_generalises_without_label_leakage(spark, sample_dir, tmp_path):
    passengers_df = PASSENGERS.read(spark, sample_dir)
    predictions_df = predict_survival(passengers_df, str(tmp_path / "model"))
    scored = labelled(sample_dir).merge(predictions_df.toPandas(), on="row_id")
    train_groups = scored.survived.where(scored.fold == "train").groupby(
        [scored.pclass, scored.person], dropna=False
    )
    scored["baseline"] = (train_groups.transform("sum") + 1) / (
        train_groups.transform("count") + 2
    )
    holdout = scored[scored.fold == "test"]
    model_loss, baseline_loss = (
        -np.log(np.where(holdout.survived == 1, probability, 1 - probability)).mean()
        for probability in (holdout.probability, holdout.baseline)
    )
    assert model_loss <= baseline_loss + 0.01
    stored_losses = Journal(spark, tmp_path / "model").read("test_loss").collect()
    assert_same_rows(
        stored_losses, [(len(holdout), float(model_loss), float(baseline_loss))]
    )

    unlabelled_df = passengers_df.withColumn("survived", F.lit(None).cast("int"))
    assert_same_rows(
        collect_rows(
            score_survival(unlabelled_df, str(tmp_path / "model")).select(
                "row_id", "probability"
            )
        ),
        collect_rows(predictions_df.select("row_id", "probability")),
    )
    flipped_df = passengers_df.withColumn(
        "survived", F.expr("if(row_id % 5 = 0, 1 - survived, survived)")
    )
    assert_same_rows(
        collect_rows(predict_survival(flipped_df, str(tmp_path / "flipped"))),
        collect_rows(predictions_df),
    )
