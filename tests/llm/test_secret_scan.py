"""Secret spans and how ownership tells examples from live values (all values are made up)."""

import base64
import hashlib
import random
import re
import time

from leadflow.llm import secret_scan

LIVE = "hV7kQ2mZ9xR4tB8nW3cL6pJ1"
COPIED = "aB3dE5fG7hJ9kL2mN4pQ6rS8"


def test_spans_and_owners(spark):
    rows = [(i, f"source{i % 4}", f"set token: {COPIED} here") for i in range(12)]
    rows += [(20 + i, f"source{i % 4}", f"the key {COPIED[::-1]} again") for i in range(12)]
    rows += [(50, "source1", f"é the key {LIVE} and PASSWORD = 'hunter22' AKIA{'Z9' * 8}"), (51, None, None), (52, "source1", "")]
    rows += [(52, "source1", "")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    out = secret_scan.scan(docs).collect()
    assert len(out) == len(rows)
    by = {r.doc_id: r.spans for r in out}
    assert [(s.kind, s.example, s.owners, s.repositories) for s in by[3]] == [("assign", True, 4, 12)]
    assert by[21] == []
    assert [(s.kind, s.example) for s in by[50]] == [("key", False), ("assign", False), ("access", False)]
    text = rows[24][2]
    assert [text[s.value_start : s.end] for s in by[50]] == [LIVE, "hunter22", "AKIA" + "Z9" * 8]
    assert by[51] == [] and by[52] == []


def test_failed_matches_still_use_up_their_text():
    text = "token = abc : abcdefgh, token=ſecret=a, apikey:'x.y=z/1' secret:token : abcdefgh"
    plain = re.compile(secret_scan.ASSIGN.pattern, re.I | re.A)
    wanted = [(m.start(), m.end()) for m in plain.finditer(text) if len(m[2]) >= 6]
    assert [(a, b) for a, kind, b, *_ in secret_scan.find_candidates(text) if kind == 0] == wanted


def test_keys_with_slashes_and_padding_are_found_whole():
    pick = random.Random(8)
    keys = [base64.b64encode(pick.randbytes(n)).decode() for n in (30, 32, 64) for _ in range(300)]  # made up, as all others
    found = [secret_scan.find_candidates(f"aws_secret_access_key = {key}\n") for key in keys]
    assert sum([(s[3], s[2]) for s in spans] == [(24, 24 + len(key))] for spans, key in zip(found, keys)) >= 0.97 * len(keys)
    between = f"see files/{LIVE}/names and com/{COPIED}"
    assert [between[s[0] : s[2]] for s in secret_scan.find_candidates(between)] == [LIVE, COPIED]
    paths = ["/usr/lib/python3.13/site-packages/pip/_internal", "src/main/java/com/acme/Base64Codec2Test/readAll", "a/b2/c/d/e/f/g/h/i/j/k/l/m"]
    assert not any(map(secret_scan.find_candidates, paths))


def test_clashing_columns_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "s", f"key {LIVE}", 3, 4)], "doc_id long, source string, text string, spans int, hash int")
    assert len(secret_scan.scan(docs).first().spans) == 1
    assert secret_scan.scan(docs.limit(0)).count() == 0


def test_lists_of_checksums_take_linear_time():
    text = "".join(f"{hashlib.sha256(bytes(str(i), 'ascii')).hexdigest()}  file-{i}.Tar7xK2mQ9zR4tB8nW3c\n" for i in range(50_000))
    began = time.process_time()
    assert len(secret_scan.find_candidates(text)) >= 50_000
    assert time.process_time() - began < 20
