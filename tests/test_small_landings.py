"""Jobs on small landing tables, made up for these tests, with results written out by hand."""

import datetime as dt
from decimal import Decimal
from tessera.plans import checks, loading, maintenance, sales

VISITORS = "email string, first_name string, last_name string, phone string, registered_at timestamp_ntz"
TYPES = "type_name string, price decimal(12,2), listed_at timestamp_ntz"
TICKETS = ("ticket_ref bigint, visitor_email string, type_name string, exhibition_title string, visit_date string, "
           "purchase_ts timestamp_ntz, received_at timestamp_ntz")
EXHIBITIONS = "title string, start_date date, end_date date, description string"
LOG = ("log_id bigint, ts timestamp_ntz, session_user string, command string, object_kind string, schema_name string, "
       "object_name string, privileges array<string>, grantee string")


def day(n):
    return dt.datetime(2026, 5, n)


def counts(store, table):
    return {r.rule: r.n_violations for r in store.read(f"{table}_violations").collect()}


def test_phone_change_cuts_spaces_and_refuses_long_text(spark, landing):
    rows = [("b@x", "Bo", "Ray", "1", day(1)), ("a@x", "Ann", "Lee", "2", day(2)), (None, "Cy", "Fox", "3", day(3))]
    folder = landing(visitors=(rows, VISITORS))
    phones = lambda df: [r.phone for r in df.orderBy("visitor_id").collect()]
    assert phones(maintenance.update_visitor_phone(spark, folder, new_phone="9" * 31)) == ["1", "2", "3"]
    assert phones(maintenance.update_visitor_phone(spark, folder, new_phone="9" + " " * 40)) == ["1", "9" + " " * 29, "3"]


def test_repricing_all_types_is_whole_or_refused(spark, landing):
    rows = [("day", Decimal("10.05"), day(1)), ("gift", Decimal("-1.00"), day(2)), ("gold", Decimal("999999.00"), day(3))]
    folder = landing(ticket_types=(rows, TYPES))
    prices = lambda factor: [str(r.price) for r in maintenance.reprice_all_ticket_types(spark, folder, factor).orderBy("ticket_type_id").collect()]
    before = ["10.05", "-1.00", "999999.00"]
    assert prices(Decimal("0.5")) == ["5.03", "-0.50", "499999.50"]
    assert prices(None) == prices(Decimal("1.1")) == prices(Decimal("-1")) == before


def test_clashes_and_keys_agree_with_a_plain_count(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    keys = {r.table_name: r for r in checks.check_primary_keys(spark, folder).collect()}
    assert len(keys) == 11 and keys["tickets"].n_null_keys == keys["tickets"].n_repeated_keys == 0
    shown = loading.load_exhibition_artworks(spark, folder).collect()
    days = {r.exhibition_id: (r.start_date, r.end_date or dt.date.max) for r in loading.load_exhibitions(spark, folder).collect()}
    assert keys["exhibition_artworks"].n_null_keys == sum(None in (r.exhibition_id, r.artwork_id) for r in shown)
    places = {(r.artwork_id, r.exhibition_id) for r in shown if None not in (r.exhibition_id, r.artwork_id)}
    needs = [(a, e, "exhibition", *days[e]) for a, e in places]
    needs += [(r.artwork_id, r.restoration_id, "restoration", r.restoration_date, r.restoration_date)
              for r in loading.load_restorations(spark, folder).collect()]
    want = {(a, e, kind, other) for a, e, _, start, end in needs[:len(places)] for b, other, kind, first, last in needs
            if a == b and start <= end and first <= last and max(start, first) <= min(end, last)
            and (kind == "restoration" or e < other)}
    got = [(r.artwork_id, r.exhibition_id, r.other_kind, r.other_id) for r in checks.artwork_schedule_clashes(spark, folder).collect()]
    assert len(got) == len(set(got)) and set(got) == want


def test_artist_exposure_is_the_same_however_common_titles_are_told_apart(spark, landing):
    credits = [("Lee", "Ann", "Untitled"), ("Lee", "Ann", "Study"), ("Lee", "Ann", "Boat"), ("Ray", None, "Untitled"),
               ("Ray", None, "Boat"), ("Fox", "Cy", "Lamp"), ("Elm", "Di", "Unseen")]
    shows = [("A", "Untitled", 1), ("A", "Study", 2), ("B", "Untitled", 1), ("C", "Study", 1), ("D", "Boat", 1), ("A", "Boat", 3), ("D", "Lamp", 2)]
    sold = [(i, "a@x", "adult", title, "2026-06-01", None, day(1)) for i, title in enumerate("AABCCCD")]
    folder = landing(artist_artworks=(credits, "artist_last_name string, artist_first_name string, artwork_title string"),
                     exhibition_artworks=(shows, "exhibition_title string, artwork_title string, display_order int"),
                     tickets=(sold, TICKETS))
    for common_from in (1, 2, 3, 100):
        rows = sales.artist_exposure(spark, folder, common_from).collect()
        assert sorted(map(tuple, rows), key=str) == [("Fox", "Cy", 1, 1), ("Lee", "Ann", 4, 7), ("Ray", None, 3, 4)]


def test_shared_audiences_are_counted_without_shuffling_pairs(spark, landing):
    # Each of 40 visitors saw 60 exhibitions, no two the same ones: 70,800 pairs.
    sold = [(v * 100 + i, f"v{v}@x", "adult", f"E{v + i:03d}", "2026-06-01", None, day(1)) for v in range(40) for i in range(60)]
    overlap = sales.exhibition_audience_overlap(spark, landing(tickets=(sold, TICKETS)))
    # No exchange stands between the making of pairs and their count.
    plan = overlap._jdf.queryExecution().executedPlan().toString()
    between = plan[plan.index("sum(n"):plan.rindex("Generate explode(higher")]
    assert "HashAggregate" in between and "Exchange" not in between
    shared = {(r.title_a, r.title_b): (r.n_a, r.n_b, r.n_shared) for r in overlap.collect()}
    assert shared[("E039", "E040")] == (40, 40, 40) and shared[("E000", "E059")] == (1, 40, 1) and ("E000", "E060") not in shared
