from authlens.llm.line_chunks import remove_repeated_passages

from .conftest import prose


def cleaned(spark, texts, **settings):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [row.text for row in remove_repeated_passages(docs, **settings).orderBy("doc_id").collect()]


def test_repeated_passages_stay_once(spark):
    passage = prose(99, 60)
    texts = [f"{prose(i, 12)}\n{prose(100 + i, 9)}\n{passage}\n{prose(200 + i, 12)}" for i in range(30)]
    found = cleaned(spark, texts)
    assert found[0] == texts[0]
    assert all(text == texts[i].replace(passage + "\n", "") for i, text in enumerate(found) if i)


def test_a_passage_of_many_lines_is_cut_alike_wherever_it_stands(spark):
    lines = [prose(500 + i, 9) for i in range(40)]
    texts = ["\n".join([prose(1000 * k + i, 9) for i in range(k)] + lines) for k in range(1, 9)]
    found = cleaned(spark, texts)
    assert found[0] == texts[0]
    for k, text in enumerate(found[1:], 2):
        rest = text.split("\n")
        assert rest[: k - 1] == texts[k - 1].split("\n")[: k - 1]  # own lines stay
        assert sum(line in lines for line in rest) <= 12


def test_a_passage_of_few_lines_goes_whatever_stands_around_it(spark):
    for sizes in ((12, 26, 17), (30, 25, 17), (9,) * 7):
        passage = "\n".join(prose(700 + i, words) for i, words in enumerate(sizes))
        around = [(prose(800 + i, 9), prose(900 + i, 11)) for i in range(12)]
        found = cleaned(spark, [f"{before}\n{passage}\n{after}" for before, after in around])
        assert found == [f"{around[0][0]}\n{passage}\n{around[0][1]}"] + [f"{before}\n{after}" for before, after in around[1:]]


def test_a_repeated_line_keeps_one_passage(spark):
    assert cleaned(spark, ["\n".join([prose(1, 10)] * 40)], mean_lines=10**9) == ["\n".join([prose(1, 10)] * 5)]


def test_short_lines_and_clean_texts_stay(spark):
    texts = [f"{prose(i, 30)}\nAll rights reserved.\n{prose(50 + i, 30)}" for i in range(20)]
    assert cleaned(spark, texts) == texts


def test_odd_documents(odd_documents):
    found = remove_repeated_passages(odd_documents)
    assert sorted(found.columns) == sorted(odd_documents.columns)
    rows, before = found.collect(), odd_documents.collect()
    assert len(rows) == len(before) and all(row._key == row.removed_lines == "kept" for row in rows)
    # Equal rows count as one document, so both copies of document 1 keep the passage; document 8 loses it.
    assert sum(row.text == before[0].text for row in rows) == 2
    assert [row.text for row in rows if row.doc_id == 8] == [""]
    assert [row.text for row in rows if row.doc_id == 2] == [None]
    assert remove_repeated_passages(odd_documents.limit(0)).count() == 0
