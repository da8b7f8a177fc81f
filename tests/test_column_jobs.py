"""Hand-made rows for the text jobs: taxon names, storage paths, dates,
barcodes, person names and note phrases. Each case states the expected value
directly, including the odd spellings the exports hold."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from specimenry.functions import specimen_taxa as st
from specimenry.functions.barcodes import barcode_array


def _one_col(spark, values, name="v"):
    return spark.createDataFrame([(v,) for v in values], f"{name} string")


def test_qualifiers_move_out_of_the_name(spark):
    df = _one_col(spark, ["Carex cf. nigra", "Carex  aff nigra L.", "Salix sp", "Poa subsp. alpina",
                          "Rosa Cf. canina", None, "Carex sp. cf. nigra"])
    got = [tuple(r) for r in df.select(st.qualifier("v"), st.without_qualifiers("v")).collect()]
    assert got == [("cf.", "Carex nigra"), ("aff", "Carex nigra L."), ("sp", "Salix"),
                   (None, "Poa subsp. alpina"), (None, "Rosa Cf. canina"), (None, None),
                   ("sp.", "Carex nigra")]


def test_hybrid_flag_needs_a_whole_token(spark):
    df = _one_col(spark, ["Salix x rubens", "x Festulolium loliaceum", "Mentha ×piperita",
                          "Carex praecox", "Salix X rubens", None])
    assert [r[0] for r in df.select(st.is_hybrid_name("v")).collect()] == [
        True, True, False, False, True, None]


def test_storage_path_parts(spark):
    df = _one_col(spark, [
        "Herbarium | Room 2 | Cabinet 12 | Shelf 3 | Box 7",
        "Herbarium | Room 2 | box 9 | BOX 10",
        "Herbarium",
        None,
    ])
    parts = st.storage_parts("v")
    cols = ["collection", "room", "aisle", "cabinet", "shelf", "box"]
    got = [tuple(r) for r in df.select(*[parts[c] for c in cols]).collect()]
    assert got == [
        ("Herbarium", "Room 2", "Cabinet 12", "12", "3", "7"),
        ("Herbarium", "Room 2", "box 9", None, None, "10"),
        (None,) * 6,
        (None,) * 6,
    ]


def test_barcode_lists_are_cleaned(spark):
    df = _one_col(spark, ["['000123']", "['000123', '0456']", "[]", "  789 ", "[' ', '0012']", None,
                          '["00042"]'])
    got = [r[0] for r in df.select(barcode_array("v")).collect()]
    assert got == [["123"], ["123", "456"], [], ["789"], ["12"], None, ["42"]]


def test_note_phrases_move_to_the_addendum(spark):
    df = _one_col(spark, ["sensu stricto torn sensu lato", " old  label sensu stricto", "plain", None])
    got = [tuple(r) for r in df.select(st.note_addendum("v"), st.notes_without_phrases("v")).collect()]
    assert got == [("sensu lato", "torn"), ("sensu stricto", "old  label"), (None, "plain"),
                   (None, None)]


def test_rank_ids_and_booleans_coerce_without_errors(spark):
    df = _one_col(spark, ["220", " 220.0 ", "x", "", None, "220.5"])
    assert [r[0] for r in df.select(st.usable_rank("v")).collect()] == [220, 220, None, None, None,
                                                                         None]
    b = _one_col(spark, ["True", "false", "yes", "1", "", None])
    assert [r[0] for r in b.select(st.coerce_boolean("v")).collect()] == [True, False, None, None,
                                                                          None, None]


def test_new_taxon_flag_is_true_or_null_never_false(spark):
    df = spark.createDataFrame(
        [("0", "false"), (None, "false"), ("12", "TRUE "), ("12", "1"), ("12", "false"), ("0.0", None)],
        "spid string, unc string")
    got = [r[0] for r in df.select(F.when(st.is_new_taxon("spid", "unc"), True)).collect()]
    assert got == [True, True, True, True, None, True]


def test_text_repair_fixes_text_that_is_misread_as_a_whole(spark):
    from specimenry.functions.match_json import repair_text

    df = _one_col(spark, ['"authorship": "VÃ©lez"; "scientificName": "Kiloa æsria Vélez"',
                          "Tav\\u00e1r. and PellÃ¸", "SÃ¸rl. ex Maat", "plain Ørum", None,
                          "\\ud83c\\udf3f leaf", "Ã( broken"])
    got = [r[0] for r in df.select(repair_text("v")).collect()]
    assert got == ['"authorship": "VÃ©lez"; "scientificName": "Kiloa æsria Vélez"',
                   "Tavár. and PellÃ¸", "Sørl. ex Maat", "plain Ørum",
                   None, "\U0001F33F leaf", "Ã( broken"]


def test_shuffle_partitions_follow_the_input_size():
    from specimenry.session import MAX_SHUFFLE_PARTITIONS, shuffle_partitions_for

    assert shuffle_partitions_for(10**6, 8) == 16
    assert shuffle_partitions_for(10 * 1024**3, 8) == 80
    assert shuffle_partitions_for(100 * 1024**4, 8000) == MAX_SHUFFLE_PARTITIONS
