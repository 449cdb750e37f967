from datetime import date

from reelworks.plans.talent import compute_track_records
from tests.builders import TRAINABLE, make_catalog
from tests.support import collect_sorted_rows


def test_track_records_count_distinct_strictly_earlier_movies_per_role(spark, tmp_path):
    release_dates = {1: date(2010, 1, 1), 2: date(2010, 1, 1), 3: date(2010, 1, 11)}
    movies = [
        {**TRAINABLE, "movie_id": key, "revenue": key * 1e6, "release_date": day}
        for key, day in release_dates.items()
    ]
    credits = [(1, 7, 1), (1, 7, 1), (2, 7, 1), (3, 7, 1), (3, 7, 2)]
    snapshot = make_catalog(
        spark, tmp_path, movies=movies, movie_people=credits
    ).snapshot()
    assert collect_sorted_rows(compute_track_records(snapshot)) == [
        (1, 7, 1, 0, None, None, None),
        (2, 7, 1, 0, None, None, None),
        (3, 7, 1, 2, 1.5e6, 6.0, 10),
        (3, 7, 2, 0, None, None, None),
    ]
