import hashlib
import re

from pipekit.llm.infilling import Cutting, infilling_job, rearrange_for_infilling, restore_texts
from pipekit.session import read_table
from tests.llm.support import ODD_TEXTS, documents, prose


def expected(doc_id, text, rearranged=100, suffix_first=50):
    """The definition, one text at a time."""
    text = text or ""
    digest = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[8 * k:8 * k + 8], 16) for k in range(4))
    units = re.findall(r"[^\n]*\n|[^\n]+", text)
    n = len(units)
    if not text or any(s in text for s in ("<P>", "<S>", "<M>")) or h3 % 100 >= rearranged:
        return n, "plain", None, None, text
    a, b = sorted((h1 % (n + 1), h2 % (n + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if h4 % 100 < suffix_first:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def made_up_texts():
    lines = [prose(k, 7 + k % 5) + "\n" for k in range(12)]
    return [*ODD_TEXTS, "\n", "\n\n\n", "a\nb", "é\n日本\n🙂", "holds <P> itself\nand more", "<S", "<", "P>\n<",
            "\r\nx\r\n", "".join(lines), "".join(lines) * 2000, "".join(lines)[:-1], *["same\ntext\n"] * 40]


def test_every_form_equals_the_definition_and_is_restored(spark):
    texts = made_up_texts()
    docs = documents(spark, texts, output="clash", form="clash", n=0, h1=5)
    for how in (Cutting(), Cutting(rearranged=60, suffix_first=10)):
        made = rearrange_for_infilling(docs, how)
        rows = {r.doc_id: tuple(r)[1:] for r in made.collect()}
        assert rows == {k: expected(k, text, how.rearranged, how.suffix_first) for k, text in enumerate(texts)}
        assert {r.doc_id: r.text for r in restore_texts(made).collect()} == {k: t or "" for k, t in enumerate(texts)}


def test_null_ids_repeated_ids_and_no_rows(spark):
    rows = [(None, "a\nb\nc"), (3, "x\ny"), (3, "x\ny"), (3, None)]
    docs = spark.createDataFrame(rows, "doc_id int, text string")
    made = rearrange_for_infilling(docs).collect()
    assert sorted(map(repr, (tuple(r) for r in made))) == sorted(repr((i, *expected(i, t))) for i, t in rows)
    assert rearrange_for_infilling(docs.where("false")).count() == 0


def test_all_documents(spark, tables):
    texts = {r.doc_id: r.text for r in read_table(spark, tables, "documents").select("doc_id", "text").collect()}
    found = infilling_job(spark, tables).collect()
    assert len(found) == len(texts)
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for r in found:
        n, form, prefix, middle, output = expected(r.doc_id, texts[r.doc_id])
        assert tuple(r) == (r.doc_id, n, form, prefix, middle, sha(output), sha(texts[r.doc_id] or ""))
