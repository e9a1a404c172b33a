"""Tests for the ML jobs: holdout accuracy, label leakage and edge-case input."""

import math
from collections import Counter, defaultdict
from datetime import date, datetime
from statistics import fmean

import numpy as np
import pytest

from tallyhouse.library import jobs as library
from tallyhouse.operators.effects import EffectsModel
from tallyhouse.school import jobs as school
from tests.awkward import generate_edge_case_feeds
from tests.expected import job_name
from tests.support import Dataset, assert_rows, rows_of

CUTOFF_DATE = date(2025, 7, 1)
VALID_LOAN_PREDICATE = """member_id IN (SELECT person_id FROM people WHERE kind = 'member')
                AND book_id IN (SELECT book_id FROM books)"""


def get_books_by_member(data: Dataset, comparison_op: str) -> dict[int, set[int]]:
    books_by_member = defaultdict(set)
    for loan in data.rows(
        "issued_books",
        f"{VALID_LOAN_PREDICATE} AND issue_date {comparison_op} '{CUTOFF_DATE}'",
    ):
        books_by_member[loan["member_id"]].add(loan["book_id"])
    return books_by_member


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_late_return_risk_meets_auc_and_calibration_thresholds(spark, supplied, scale):
    data = supplied(scale)
    risk = dict(rows_of(library.late_return_risk(spark, data.path)))
    predicate_prefix = (
        f"lower(status) = 'returned' AND issue_date >= '{CUTOFF_DATE}' AND return_date"
    )
    late_scores, on_time_scores = (
        np.array(
            [
                risk[loan["issue_id"]]
                for loan in data.rows(
                    "issued_books", f"{predicate_prefix} {comparison}"
                )
            ]
        )
        for comparison in ("> due_date", "<= due_date")
    )
    auc = (np.sign(late_scores[:, None] - on_time_scores).mean() + 1) / 2
    assert auc >= 0.65
    all_scores = np.concatenate([late_scores, on_time_scores])
    assert abs(all_scores.mean() - len(late_scores) / len(all_scores)) <= 0.06


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_marks_forecast_outperforms_mean_baseline(spark, supplied, scale):
    data = supplied(scale)
    predictions = dict(rows_of(school.marks_forecast(spark, data.path)))
    predicate_prefix = "marks BETWEEN 0 AND 100 AND enrolled_at"
    train_mean = fmean(
        row["marks"]
        for row in data.rows("enrollments", f"{predicate_prefix} < '{CUTOFF_DATE}'")
    )
    holdout_rows = data.rows("enrollments", f"{predicate_prefix} >= '{CUTOFF_DATE}'")
    error = math.hypot(
        *(row["marks"] - predictions[row["enrollment_id"]] for row in holdout_rows)
    )
    assert error <= 0.8 * math.hypot(
        *(row["marks"] - train_mean for row in holdout_rows)
    )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_recommendations_outperform_popularity_baseline(spark, supplied, scale):
    data = supplied(scale)
    history = get_books_by_member(data, "<")
    holdout = get_books_by_member(data, ">=")
    recommendations = rows_of(library.book_recommendations(spark, data.path))
    hits = {member for member, _, book in recommendations if book in holdout[member]}
    reader_counts = Counter(book for books in history.values() for book in books)
    popular_books = sorted(reader_counts, key=lambda book: (-reader_counts[book], book))
    baseline_hits = sum(
        not holdout[member].isdisjoint(
            [
                book
                for book in popular_books[: len(borrowed) + 5]
                if book not in borrowed
            ][:5]
        )
        for member, borrowed in history.items()
    )
    assert len(hits) >= 1.2 * baseline_hits


def test_recommendations_match_brute_force_scoring(spark, dataset):
    history = get_books_by_member(dataset, "<")
    author_by_book = {book["book_id"]: book["author"] for book in dataset.rows("books")}
    reader_counts = Counter(book for books in history.values() for book in books)
    author_counts = Counter(author_by_book[book] for book in reader_counts.elements())
    total_reads, expected = reader_counts.total(), []
    for member, borrowed in history.items():
        author_affinity = Counter(
            author_by_book[book]
            for book in borrowed
            if author_by_book[book] is not None
        )
        scores = {
            book: max(
                4 * (count / total_reads),
                author_affinity[author_by_book[book]] ** 2
                * (count / author_counts[author_by_book[book]]),
            )
            for book, count in reader_counts.items()
            if book not in borrowed
        }
        top_books = sorted((-score, book) for book, score in scores.items())[:5]
        expected += [
            (member, rank, book) for rank, (_, book) in enumerate(top_books, start=1)
        ]
    assert_rows(library.book_recommendations(spark, dataset.path), expected)


@pytest.mark.parametrize(
    ("job", "feed", "since", "highest"),
    [
        (library.late_return_risk, "issued_books", "issue_date", 1),
        (school.marks_forecast, "enrollments", "enrolled_at", 100),
    ],
)
def test_every_holdout_row_is_scored_without_label_leakage(
    spark, tmp_path, job, feed, since, highest
):
    feeds = generate_edge_case_feeds(seed=4)
    data = Dataset.write(tmp_path / "as_sent", feeds)
    scores = rows_of(job(spark, data.path))
    holdout_rows = data.rows(feed, f"{since} >= '{CUTOFF_DATE}'")
    assert sorted(row_id for row_id, _ in scores) == [
        next(iter(row.values())) for row in holdout_rows
    ]
    assert all(0 <= score <= highest for _, score in scores)

    for loan in feeds["issued_books"]:
        if (loan["issue_date"] or date.min) >= CUTOFF_DATE:
            loan.update(status="Returned", return_date=date(2025, 1, 1))
    for enrollment in feeds["enrollments"]:
        if (enrollment["enrolled_at"] or datetime.min).date() >= CUTOFF_DATE:
            enrollment.update(marks=0)
    assert_rows(job(spark, Dataset.write(tmp_path / "altered", feeds).path), scores)


@pytest.mark.parametrize(
    "job", [library.late_return_risk, school.marks_forecast], ids=job_name
)
def test_saved_model_scores_without_retraining(
    spark, awkward, tmp_path, monkeypatch, job
):
    scores = rows_of(job(spark, awkward.path, str(tmp_path)))
    monkeypatch.delattr(EffectsModel, "fit")
    assert_rows(job(spark, awkward.path, str(tmp_path), retrain=False), scores)


def test_predicts_prior_without_training_data(spark, tmp_path):
    feeds = {
        "issued_books": [{"issue_id": 1, "issue_date": CUTOFF_DATE}],
        "enrollments": [{"enrollment_id": 1, "enrolled_at": datetime(2025, 7, 1)}],
    }
    data = Dataset.write(tmp_path, feeds)
    assert_rows(library.late_return_risk(spark, data.path), [(1, 0.5)])
    assert_rows(school.marks_forecast(spark, data.path), [(1, 50.0)])
    assert_rows(library.book_recommendations(spark, data.path), [])
