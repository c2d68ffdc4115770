"""Author name blocks join case, accent and initial variants and keep different people apart."""

from biblioforge.operators import names


def test_blocks(spark):
    # Author names made up for the test.
    rows = [("José García",), ("JOSE GARCIA",), ("J. Garcia",), ("García, José",), ("Jane Garcia",),
            ("Maria Garcia",), ("K. Okafor",), ("Kemi Okafor",), ("Zoë Ng",), ("Zoe Ng",), ("Lab",), ("  José   García ",)]
    authors = spark.createDataFrame(rows, "author_name string")
    out = {r.author_name: r for r in names.author_name_blocks(authors).collect()}
    j = {"José García", "JOSE GARCIA", "García, José"}
    assert j <= set(out)
    assert len({out[n].block_key for n in j}) == 1
    assert out["José García"].block_spellings == 3
    assert out["José García"].block_authorships == 4
    # Jane is someone else, and "J. Garcia" may be either of the two.
    assert "Jane Garcia" not in out and "J. Garcia" not in out
    assert out["K. Okafor"].block_key == out["Kemi Okafor"].block_key
    assert "Maria Garcia" not in out and "Lab" not in out
    assert out["Zoë Ng"].block_key == out["Zoe Ng"].block_key != out["José García"].block_key
