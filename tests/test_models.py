"""Test models against brute-force results, simple baselines on held-out data, and synthetic data with known structure."""

import random
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, desc, expr, when

from hubbub.models import circles, lookalikes
from hubbub.models.automation import (
    SIGNAL_WEIGHTS,
    compute_automation_scores,
    calibrate_scores,
)
from hubbub.models.classifier import (
    classify_comments,
    load_classifier,
    predict_communities,
)
from hubbub.models.discussion_topics import discover_topics
from hubbub.models.forecast import forecast_volume
from hubbub.models.recommendations import recommend_communities
from hubbub.models.related_terms import suggest_terms
from hubbub.models.schedule_clusters import cluster_schedules
from hubbub.models.submission_scores import predict_scores
from hubbub.operators.copies import get_posting_times
from hubbub.operators.watchlist import Watchlist
from hubbub.plans import learning
from hubbub.plans.data_folder import DataFolder
from hubbub.plans.shared_sql import DEDUPLICATED_COMMENTS, POSTING_TIMES
from hubbub.sources import schemas
from hubbub.sources.versions import read_report
from tests.builders import at, make_df
from tests.comparison import connect, collect_sorted

CUTOFF = at("2017-10-01")
SUNDAY = at("2017-01-01")
AUTHOR_TIMES_SCHEMA = "author string, created_utc timestamp_ntz"


@pytest.fixture(scope="module")
def sample(data_root) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture(params=["sample", "awkward"])
def folder(request, sample, awkward_dir) -> str:
    return sample if request.param == "sample" else str(awkward_dir)


def quality(spark, output_dir):
    return read_report(spark, f"{output_dir}/quality").first()


def compute_weekly_schedules(folder: str) -> tuple[list[str], np.ndarray]:
    rows = connect(folder).sql(f"""
        SELECT author, list(dayofweek(created_utc) * 24 + hour(created_utc)) FROM {POSTING_TIMES}
        GROUP BY author HAVING count(*) >= 20 ORDER BY author
    """).fetchall()
    return [author for author, _ in rows], np.array(
        [np.bincount(slots, minlength=168) for _, slots in rows]
    )


def test_similar_schedules_have_exact_cosines_and_near_optimal_neighbors(spark, folder):
    authors, schedules = compute_weekly_schedules(folder)
    unit_vectors = schedules / np.linalg.norm(schedules, axis=1, keepdims=True)
    cosines = unit_vectors @ unit_vectors.T - 2 * np.eye(len(authors))
    data = DataFolder(spark, folder)
    matches = collect_sorted(
        lookalikes.find_similar_schedules(
            get_posting_times(data.comments, data.history), block_rows=40
        )
    )

    assert [row[:2] for row in matches] == [
        (author, rank) for author in authors for rank in range(1, 6)
    ]
    neighbors = np.array([authors.index(row[2]) for row in matches]).reshape(-1, 5)
    similarities = np.array([row[3] for row in matches]).reshape(-1, 5)
    assert all(len(set(row)) == 5 for row in neighbors)
    assert similarities == pytest.approx(np.take_along_axis(cosines, neighbors, axis=1))
    assert (np.diff(similarities) <= 0).all()
    assert (similarities >= -np.sort(-cosines)[:, :5] - 0.05).mean() >= 0.95


def test_neighbor_search_stays_accurate_when_probing_few_cells(spark, sample):
    _, schedules = compute_weekly_schedules(sample)
    hourly = schedules.reshape(-1, 7, 24).sum(axis=1)
    smoothed = np.tile(
        2 * hourly + np.roll(hourly, 1, axis=1) + np.roll(hourly, -1, axis=1), 7
    )
    probabilities = smoothed / smoothed.sum(axis=1, keepdims=True)
    sampled_counts = np.random.default_rng(0).multinomial(
        np.tile(schedules.sum(axis=1), 10), np.tile(probabilities, (10, 1))
    )
    rows = np.column_stack(
        [*sampled_counts.nonzero(), sampled_counts[sampled_counts > 0]]
    ).tolist()
    times = make_df(spark, "number int, slot int, size int", rows).selectExpr(
        "lpad(number, 6, '0') AS author",
        "TIMESTAMP_NTZ '2017-01-01' + INTERVAL 1 HOUR * slot AS created_utc",
        "explode(sequence(1, size))",
    )
    similarities = np.array(
        [row[3] for row in collect_sorted(lookalikes.find_similar_schedules(times))]
    ).reshape(-1, 5)
    unit_vectors = sampled_counts / np.linalg.norm(
        sampled_counts, axis=1, keepdims=True
    )
    exact_top_similarities = -np.sort(-unit_vectors[:1000] @ unit_vectors.T)[:, 1:6]
    assert (similarities[:1000] >= exact_top_similarities - 0.05).mean() >= 0.97


@pytest.mark.parametrize(("twins", "neighbors"), [(0, 0), (1, 0), (3, 2), (400, 5)])
def test_authors_with_identical_schedules_are_neighbors(spark, twins, neighbors):
    times = make_df(
        spark,
        AUTHOR_TIMES_SCHEMA,
        [(f"twin{number}", SUNDAY) for number in range(twins)],
    )
    matches = collect_sorted(lookalikes.find_similar_schedules(times, min_comments=1))
    assert len(matches) == twins * neighbors
    assert all(
        author != neighbor and similarity == 1
        for author, _, neighbor, similarity in matches
    )


def test_clusters_converge_and_beat_peak_quarter_of_day_baseline(
    spark, folder, tmp_path
):
    authors, schedules = compute_weekly_schedules(folder)
    hourly = schedules.reshape(-1, 7, 24).sum(axis=1)
    profiles = hourly / hourly.sum(axis=1, keepdims=True)
    result = learning.schedule_clusters(spark, folder, keep_in=str(tmp_path))
    names, comment_counts, clusters, distances = zip(*collect_sorted(result))
    assert (list(names), list(comment_counts), set(clusters)) == (
        authors,
        hourly.sum(axis=1).tolist(),
        {0, 1, 2, 3},
    )

    centroids = np.array(
        [profiles[np.equal(clusters, cluster)].mean(axis=0) for cluster in range(4)]
    )
    centroid_distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assert distances == pytest.approx(
        centroid_distances[np.arange(len(authors)), clusters], abs=1e-9
    )
    assert (centroid_distances.argmin(axis=1) == clusters).mean() >= 0.95
    assert np.array(
        [
            row[2]
            for row in collect_sorted(read_report(spark, f"{tmp_path}/mean_profiles"))
        ]
    ) == pytest.approx(centroids)
    peak_quarters = hourly.reshape(-1, 4, 6).sum(axis=2).argmax(axis=1)
    groups = (profiles[peak_quarters == quarter] for quarter in set(peak_quarters))
    assert np.square(distances).sum() <= sum(
        np.square(group - group.mean(axis=0)).sum() for group in groups
    )


def test_empty_clusters_are_reinitialized_regardless_of_partitioning(spark, tmp_path):
    times = make_df(
        spark,
        AUTHOR_TIMES_SCHEMA,
        [
            (f"a{number}", SUNDAY + timedelta(hours=min(number, 3)))
            for number in range(9)
        ],
    )
    first, second = (
        collect_sorted(
            cluster_schedules(times.repartition(n), str(tmp_path), min_comments=1)
        )
        for n in (1, 5)
    )
    assert first == second
    assert {(cluster, distance) for _, _, cluster, distance in first} == {
        (cluster, 0.0) for cluster in range(4)
    }


def test_classifier_scores_every_holdout_comment(spark, folder, sample, tmp_path):
    holdout = connect(folder).sql(f"""
        SELECT id, subreddit, body FROM {DEDUPLICATED_COMMENTS}
        WHERE created_utc >= '2017-10-01' AND body NOT IN ('', '[deleted]', '[removed]') ORDER BY id
    """).fetchall()
    predictions = collect_sorted(
        learning.community_classifier(spark, folder, keep_in=str(tmp_path))
    )
    assert [row[:2] for row in predictions] == [row[:2] for row in holdout]
    assert all(0 <= confidence <= 1 for *_, confidence in predictions)
    assert len(
        {(comment[2], row[2]) for comment, row in zip(holdout, predictions)}
    ) == len({row[2] for row in holdout})
    metrics = quality(spark, tmp_path)
    assert metrics.accuracy == pytest.approx(
        np.mean([label == predicted for _, label, predicted, _ in predictions])
    )
    assert folder != sample or metrics.accuracy >= 1.5 * metrics.baseline_accuracy


def test_classifier_is_not_trained_on_holdout_comments(spark, tmp_path):
    rows = [
        ("pets", SUNDAY, "purring cats"),
        ("cars", SUNDAY, "fast engines"),
        *[("new", CUTOFF, "cats")] * 9,
    ]
    comments = [
        {"id": str(n), "subreddit": s, "created_utc": t, "body": b}
        for n, (s, t, b) in enumerate(rows)
    ]
    predictions = classify_comments(
        make_df(spark, schemas.COMMENTS, comments), CUTOFF, str(tmp_path)
    )
    assert collect_sorted(predictions.select("predicted").distinct()) == [("pets",)]
    unseen_comments = make_df(spark, "body string", [("ENGINES!",)])
    assert (
        predict_communities(load_classifier(spark, str(tmp_path)), unseen_comments)
        .first()
        .predicted
        == "cars"
    )


def test_classifier_predicts_smallest_of_thousands_of_communities(spark, tmp_path):
    rows = [
        (f"c{number // 2}", SUNDAY, f"the word{number // 2}") for number in range(5000)
    ]
    rows += [
        ("tiny", SUNDAY, "the quince"),
        ("tiny", CUTOFF, "quince, the quince"),
        ("c7", CUTOFF, "word7"),
    ]
    comments = [
        {"id": str(n), "subreddit": s, "created_utc": t, "body": b}
        for n, (s, t, b) in enumerate(rows)
    ]
    predictions = classify_comments(
        make_df(spark, schemas.COMMENTS, comments), CUTOFF, str(tmp_path)
    )
    assert collect_sorted(predictions.select("subreddit", "predicted")) == [
        ("c7", "c7"),
        ("tiny", "tiny"),
    ]


def test_recommendations_are_independent_of_initial_neighborhood_size(
    spark, awkward_dir, tmp_path
):
    comments = DataFolder(spark, awkward_dir).comments.withColumn(
        "author", expr("string(hash(id) % 60)")
    )
    narrow_result, wide_result = (
        recommend_communities(comments, CUTOFF, str(tmp_path), 2, size)
        for size in (1, 100)
    )
    assert collect_sorted(
        narrow_result.select("author", "subreddit")
    ) == collect_sorted(wide_result.select("author", "subreddit"))


def test_models_handle_single_example_and_require_training_data_to_score(
    spark, tmp_path
):
    rows = [
        {
            "id": row_id,
            "subreddit": "solo",
            "created_utc": timestamp,
            "body": "!?",
            "score": 0,
        }
        for row_id, timestamp in [("earlier", SUNDAY), ("later", CUTOFF)]
    ]
    comments, submissions = (
        make_df(spark, schema, rows)
        for schema in (schemas.COMMENTS, schemas.SUBMISSIONS)
    )
    assert collect_sorted(classify_comments(comments, CUTOFF, str(tmp_path / "a"))) == [
        ("later", "solo", "solo", 1.0)
    ]
    assert collect_sorted(
        predict_scores(submissions, comments, CUTOFF, str(tmp_path / "b"))
    ) == [("later", 0.0, 0.0)]
    assert classify_comments(comments.limit(0), CUTOFF, str(tmp_path / "c")).isEmpty()
    assert discover_topics(comments, submissions, str(tmp_path / "d")).isEmpty()
    with pytest.raises(ValueError, match="nothing before the cutoff"):
        predict_scores(submissions, comments, SUNDAY, str(tmp_path / "e"))


def test_recommendations_exclude_seen_communities_and_beat_popularity_baseline(
    spark, folder, sample, tmp_path
):
    rows = connect(folder).sql("""
        SELECT DISTINCT lower(author), lower(subreddit), created_utc < '2017-10-01' FROM community_comments
        WHERE lower(author) <> 'none' AND created_utc IS NOT NULL
    """).fetchall()
    train, holdout = (
        {row[:2] for row in rows if row[2] == is_train} for is_train in (True, False)
    )
    author_counts = Counter(community for _, community in train)
    popular = sorted(
        author_counts, key=lambda community: (-author_counts[community], community)
    )
    baseline = {
        author: [name for name in popular if (author, name) not in train][:5]
        for author, _ in train
    }

    recommended = defaultdict(dict)
    result = learning.community_recommendations(spark, folder, keep_in=str(tmp_path))
    for author, rank, community, score in collect_sorted(result):
        assert community in author_counts and (author, community) not in train
        assert rank == len(recommended[author]) + 1 and all(
            score <= other for other in recommended[author].values()
        )
        recommended[author][community] = score
    assert all(
        len(recommended[author]) == len(names) for author, names in baseline.items()
    )
    hits = [
        sum((a, name) in holdout for a, names in recs.items() for name in names)
        for recs in (recommended, baseline)
    ]
    assert list(quality(spark, tmp_path)) == hits
    assert folder != sample or hits[0] > hits[1]


def test_forecasts_cover_every_community_and_beat_seasonal_naive_baseline(
    spark, folder, sample, tmp_path
):
    rows = connect(folder).sql("""
        SELECT lower(subreddit), created_utc::DATE, count(DISTINCT id) FROM community_comments
        WHERE year(created_utc) = 2017 GROUP BY ALL
    """).fetchall()
    volume = Counter({(community, day): count for community, day, count in rows})
    days = [date(2017, 12, 4) + timedelta(offset) for offset in range(28)]
    train_communities = sorted(
        {community for community, day in volume if day < days[0]}
    )
    forecasts = collect_sorted(
        learning.volume_forecast(spark, folder, keep_in=str(tmp_path))
    )
    assert [row[:3] for row in forecasts] == [
        (name, day, volume[name, day]) for name in train_communities for day in days
    ]
    assert all(0 <= forecast < np.inf for *_, forecast in forecasts)

    last_week = {day: date(2017, 11, 27) + timedelta(day.weekday()) for day in days}
    metrics = quality(spark, tmp_path)
    errors = (
        volume[name, last_week[day]] - actual for name, day, actual, _ in forecasts
    )
    assert metrics.baseline_squared_error == sum(error**2 for error in errors)
    assert folder != sample or metrics.squared_error < metrics.baseline_squared_error


def test_forecast_learns_weekly_seasonality_without_data_leakage(spark, tmp_path):
    daily_counts = [10 if day % 7 == 0 else 2 for day in range(140)] + [500]
    rows = [
        {
            "id": f"{day}-{n}",
            "subreddit": "news",
            "created_utc": SUNDAY + timedelta(day),
        }
        for day, count in enumerate(daily_counts)
        for n in range(count)
    ]
    last_day = SUNDAY.date() + timedelta(139)
    forecasts = forecast_volume(
        make_df(spark, schemas.COMMENTS, rows),
        SUNDAY.date(),
        last_day,
        str(tmp_path),
        8,
    )
    assert [row[3] for row in collect_sorted(forecasts)] == pytest.approx(
        [10, 2, 2, 2, 2, 2, 2, 10], rel=0.05
    )


def test_scores_are_predicted_without_data_leakage(spark, folder, sample, tmp_path):
    expected = connect(folder).sql("""
        SELECT id, ln(1 + greatest(max(score), 0)::DOUBLE) FROM submissions
        GROUP BY id HAVING max(created_utc) >= '2017-10-01' AND max(score) IS NOT NULL
    """).fetchall()
    predictions = collect_sorted(
        learning.submission_score_model(spark, folder, keep_in=str(tmp_path))
    )
    assert {
        submission_id: actual for submission_id, actual, _ in predictions
    } == pytest.approx(dict(expected))
    assert np.isfinite([predicted for *_, predicted in predictions]).all()
    metrics = quality(spark, tmp_path)
    assert folder != sample or metrics.error <= 0.95 * metrics.baseline_error

    data = DataFolder(spark, folder)
    is_holdout = col("id").isin([submission_id for submission_id, _ in expected])
    overrides = {
        name: when(is_holdout, 7).otherwise(col(name))
        for name in ("score", "ups", "downs", "num_comments")
    }
    future_timestamp = expr("TIMESTAMP_NTZ '+10001-01-01'")
    future_comments = data.comments.withColumns(
        {"id": expr("id || 'x'"), "created_utc": future_timestamp}
    )
    rescored = predict_scores(
        data.submissions.withColumns(overrides),
        data.comments.union(future_comments),
        CUTOFF,
        str(tmp_path),
    )
    assert [row[2] for row in collect_sorted(rescored)] == pytest.approx(
        [row[2] for row in predictions], abs=1e-5
    )


def test_author_clustering_recovers_synthetic_groups_despite_hub(spark):
    rng = random.Random(4)
    authors = [f"g{group}-{member:02}" for group in range(4) for member in range(15)]
    reply_edges = [
        (a, b)
        for a in authors
        for b in authors
        if rng.random() < (0.5 if a[:2] == b[:2] else 0.01)
    ]
    reply_edges += [("hub", name) for name in authors]
    rows = [{"id": name, "author": name, "subreddit": name[-1]} for name in authors]
    rows += [
        {"id": f"{a}>{b}", "author": a, "parent_id": f"t1_{b}", "subreddit": a[-1]}
        for a, b in reply_edges
    ]
    assignments = (
        circles.cluster_authors(make_df(spark, schemas.COMMENTS, rows))
        .filter("author <> 'hub'")
        .collect()
    )
    assert {row.author: row.circle for row in assignments} == {
        name: f"{name[:2]}-00" for name in authors
    }
    assert all(
        row.inside_share > 0.5 and row.circle_communities >= 10 for row in assignments
    )


def test_discovered_topics_separate_synthetic_themes(spark, tmp_path):
    rng = random.Random(5)
    rows = [
        {
            "id": f"{theme}{number}",
            "subreddit": theme.title(),
            "link_id": f"t3_{theme}{number // 4}",
            "created_utc": SUNDAY,
            "body": "the and "
            + " ".join(f"{theme}{rng.randrange(25)}" for _ in range(6)),
        }
        for theme in ("cook", "sail", "code")
        for number in range(160)
    ]
    deleted_comment = {
        "id": "gone",
        "subreddit": "cook",
        "link_id": "t3_gone",
        "body": "[deleted]",
    }
    comments = make_df(spark, schemas.COMMENTS, [*rows, *rows[:9], deleted_comment])
    submissions = make_df(
        spark,
        schemas.SUBMISSIONS,
        [{"name": "t3_cook0", "title": "cook1"}, {"id": "nameless"}],
    )
    summary = discover_topics(
        comments, submissions, str(tmp_path), topics=6, max_thread_share=0.5
    ).collect()
    assert (
        sum(row.threads for row in summary),
        sum(row.comments for row in summary),
    ) == (121, 481)
    assert [(row.period, row.threads) for row in summary if row.topic is None] == [
        (None, 1)
    ]
    assert all(
        word.startswith(row.subreddit)
        for row in summary
        for word in (row.label or "").split()
    )


def test_theme_of_rare_words_gets_separate_topic(spark, tmp_path):
    long_body = " ".join(f"often{number}" for number in range(25_000))
    bodies = [("wordy", long_body)] * 3 + [
        ("rare", "quince medlar"),
        ("rare", "medlar sloe quince"),
    ]
    rows = [
        {"id": str(n), "link_id": str(n), "subreddit": name, "body": body}
        for n, (name, body) in enumerate(bodies)
    ]
    comments = make_df(spark, schemas.COMMENTS, rows)
    submissions = make_df(spark, schemas.SUBMISSIONS, [])
    summary = discover_topics(
        comments, submissions, str(tmp_path), topics=2, max_thread_share=1
    )
    assert collect_sorted(
        summary.filter("subreddit = 'rare'").select("label", "threads")
    ) == [("medlar quince sloe", 2)]


def test_short_and_compound_terms_stay_intact_and_do_not_suggest_own_tokens(spark):
    rng = random.Random(7)
    contexts = {
        "eu": "vote",
        "bloc": "vote",
        "o'drevan": "sing",
        "bard": "sing",
        "glim_9": "code",
        "tool": "code",
    }
    occurrences = [*contexts.items()] * 60
    bodies = [
        (f"{context}{rng.randrange(9)} {term} {context}{rng.randrange(9)}",)
        for term, context in occurrences
    ]
    terms = make_df(
        spark,
        schemas.WATCH_TERMS,
        [("a", "% eu %"), ("b", "% o'drevan %"), ("c", "%glim\\_9%")],
    )
    suggestions = suggest_terms(
        make_df(spark, "body string", bodies), Watchlist(terms), top=100
    )
    expected = [("eu", "% bloc %"), ("glim_9", "% tool %"), ("o'drevan", "% bard %")]
    assert (
        collect_sorted(suggestions.filter("rank = 1").select("term", "pattern"))
        == expected
    )
    assert not {("b", "o"), ("b", "drevan"), ("c", "9")} & set(
        collect_sorted(suggestions.select("topic", "word"))
    )


def test_word_with_same_context_is_suggested_first(spark):
    rng = random.Random(6)
    contexts = {
        "tax": "money",
        "levy": "money",
        "duty": "money",
        "cat": "pet",
        "dog": "pet",
    }
    bodies = [
        f"{context}{rng.randrange(9)} {word} {context}{rng.randrange(9)} the"
        for word, context in [*contexts.items()] * 60
    ]
    comments = make_df(spark, "body string", [(body,) for body in [*bodies, "", None]])
    terms = make_df(
        spark,
        schemas.WATCH_TERMS,
        [("taxes", "% tax %"), ("taxes", "%duty%"), ("unheard", "%xyzzy%")],
    )
    suggestions = suggest_terms(comments, Watchlist(terms), top=1).select(
        "topic", "term", "pattern"
    )
    assert collect_sorted(suggestions) == [
        ("taxes", "duty", "% levy %"),
        ("taxes", "tax", "% levy %"),
    ]


def test_automation_score_is_highest_for_bot_and_low_for_new_authors(
    spark, awkward_dir
):
    # This bot and its messages are synthetic.
    rows = []
    for number in range(200):
        asked_at = SUNDAY + timedelta(hours=number)
        rows.append(
            {
                "id": f"q{number}",
                "author": f"asker{number}",
                "created_utc": asked_at,
                "body": "why?",
            }
        )
        reply = {
            "id": f"r{number}",
            "author": "HelperBot",
            "parent_id": f"t1_q{number}",
        }
        rows.append(
            reply
            | {
                "created_utc": asked_at + timedelta(seconds=3),
                "body": f"See page {number}.",
            }
        )
    data = DataFolder(spark, awkward_dir)
    scores = compute_automation_scores(
        data.comments.union(make_df(spark, schemas.COMMENTS, rows)), data.history
    )
    ranked = scores.orderBy(desc("score")).collect()
    assert ranked[0].author == "helperbot" and ranked[0].score > 0.9
    assert (
        min(ranked[0].sleeplessness, ranked[0].reply_speed, ranked[0].repetition) > 0.85
    )
    assert all(
        0 <= row.score < 0.05 for row in ranked if row.author.startswith("asker")
    )


def test_calibration_learns_predictive_signal_from_latest_non_null_reviews(
    spark, tmp_path
):
    signals = (
        f"pmod(hash(id, '{name}'), 100) / 100 AS {name}" for name in SIGNAL_WEIGHTS
    )
    scores = (
        spark.range(400)
        .selectExpr("'a' || id AS author", *signals)
        .withColumn("score", col("repetition"))
    )
    reviews = scores.selectExpr(
        "upper(author) AS author",
        "TIMESTAMP_NTZ '2018-02-01' AS reviewed_at",
        "stack(3, 1, pace <= 0.7, 2, pace > 0.7, 3, NULL) AS (review_id, automated)",
    )
    result = calibrate_scores(scores, reviews, str(tmp_path))
    assert (
        result.filter(
            "reviewed_as = (pace > 0.7) AND probability BETWEEN 0 AND 1"
        ).count()
        == 400
    )
    metrics = quality(spark, tmp_path)
    assert (
        metrics.roc_area > 0.98
        and metrics.baseline_roc_area < 0.7
        and 60 < metrics.authors < 140
    )
