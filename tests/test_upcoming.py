"""Race cards take their form from known runs only."""

from datetime import date

from furlong.plans.upcoming import card_history, race_cards
from furlong.schema import CLEAN_RUN_COLUMNS, RAW_RESULT_COLUMNS, RAW_RESULT_SCHEMA

RUNS = ("race_id long, horse string, horse_no int, race_date date, finish int, odds double, weight_carried double, final_3f double, going string, "
        "surface string, distance int, jockey string, race_class string, meeting string, sex string, age int, year int")


def raw(spark, *rows):
    return spark.createDataFrame([tuple(row.get(c) for c in RAW_RESULT_COLUMNS) for row in rows], RAW_RESULT_SCHEMA)


def test_cards_hide_results_and_count_once(spark):
    card = {"race_id": "7", "horse": "A", "race_date": "2024年1月6日", "source_file": "2024.csv"}
    got = race_cards(raw(spark, card | {"finish": "1", "odds": "2.0"}, card | {"finish": "9", "odds": "---"},
                         card | {"surface": "障"}, card | {"race_date": "2023年12月31日"}, card | {"race_date": None}), "2023-12-31").collect()
    assert [(r.race_id, r.race_date, r.finish, r.odds, r.final_3f) for r in got] == [(7, date(2024, 1, 6), None, None, None)]


def test_cards_are_no_form_for_each_other(spark):
    def run(race, horse, day, finish):
        row = {"race_id": race, "horse": horse, "race_date": day, "finish": finish, "race_class": "G3", "year": day.year}
        return tuple(row.get(c) for c in CLEAN_RUN_COLUMNS)

    known = spark.createDataFrame([run(1, "A", date(2023, 12, 1), 4), run(2, "A", date(2023, 12, 31), 2)], RUNS)
    cards = spark.createDataFrame([run(3, "A", date(2024, 1, 7), None), run(4, "A", date(2024, 3, 31), None), run(3, "B", date(2024, 1, 7), None)], RUNS)
    got = card_history(known, cards, "2023-12-31").orderBy("horse", "race_id").collect()
    assert [(r.race_id, r.start_no, r.last_finish_order, r.days_since_last_race, r.is_debut) for r in got] == [
        (3, 3, 2, 7, 0), (4, 3, 2, 91, 0), (3, 1, None, None, 1)]
    assert got[0].interval_category == "連闘" and got[2].interval_category == "デビュー"
