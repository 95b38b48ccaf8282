"""All credentials in these tests are synthetic."""

import re
import time
from hashlib import sha256

import pytest

from tests.llm.support import DOCS_SCHEMA, column, documents, with_conflicting_columns
from tests.support import create_df, rows
from varve.llm.queries import read_table, secret_findings
from varve.llm.secret_scan import (
    PREFILTER_PATTERN,
    find_secrets,
    redact_secrets,
    scan_text,
    score_literals,
)


@pytest.mark.parametrize(
    "text, literals",
    [
        ('db_pass = "x9!Tq2"', ["x9!Tq2"]),
        ("it's set: authToken: str = 'h4$h me' # don't", ["h4$h me"]),
        ('{"user": "kim", "client_secret": "a\\"b$c!"}', ['a\\"b$c!']),
        ("export SIGNING_KEY=correcthorse", ["correcthorse"]),
        ("$config['pwd'] => 'p@ss w0rd';", ["p@ss w0rd"]),
        ('pwd := "p@ss1"', ["p@ss1"]),
        ("Server=db;Pwd=hunter#2;Timeout=30", ["hunter#2"]),
        ("https://host.example/x?page=2&access_key=Zx81%2Fq&y=1", ["Zx81%2Fq"]),
        ("<user>kim</user><password>s3 cr3t</password>", ["s3 cr3t"]),
        ("define('DB_PASSWORD', 'l0ck&key');", ["l0ck&key"]),
        ('private_key = """line 1\nline 2"""', ["line 1\nline 2"]),
        ('a = "Qw"\nb = a + "9!z"\nother = "Zz9!z"\npassword = b', ["Qw", "9!z"]),
        ('k = "old-1"\nk = "new-2"\npwd = k\nk = "later-3"', ["new-2"]),
        ('k = "ab"\nk += "c9!"\npwd = k', ["ab", "c9!"]),
        ("db.pwd=${shared}\nshared=t0p!s3cret", ["t0p!s3cret"]),
        ('key = "Zk3$9fLq0#pXw7Vb"; sort_key = "name"', ["Zk3$9fLq0#pXw7Vb"]),
        (
            'password_file = "/etc/creds1"; max_tokens = 40960; tokenizer = "bpe-50k"',
            [],
        ),
        (
            'password = read("x1"); pwd = ${UNSET}; secret = "********"; token = None',
            [],
        ),
        ('if pwd == "x9!Tq2": pass', []),
        ("Her secret: patience.", []),
        ("a = b\nb = a\npwd = a", []),
        (
            'class Token:\n    """Lasts 24 hours."""\n    def check(pwd):\n        """Tries 3 times."""',
            [],
        ),
        ('pwd = "x9!" +\n    "Tq2"\nuser = "kim"', ["x9!", "Tq2"]),
        ('pwd = "x9!"\n    + "Tq2";', ["x9!", "Tq2"]),
        ('pwd = (\n  "x9!"\n  "Tq2"\n)\n"Docs."', ["x9!", "Tq2"]),
        ('pwd = "x9!" \\\n  "Tq2"', ["x9!", "Tq2"]),
        ("api_keys:\n  - x9!Tq2\n  - 'y8?Up3'\nuser: kim4", ["x9!Tq2", "y8?Up3"]),
        (
            "db:\n  private_key: |-\n    line 1\n\n    line 2\n  user: kim4",
            ["line 1\n\n    line 2"],
        ),
        ("[client]\npwd = hunter2\n", ["hunter2"]),
        (
            "pwd = hunter22\npwd: my_pass_9\nPWD=eDkhVHEyCg==",
            ["hunter22", "my_pass_9", "eDkhVHEyCg=="],
        ),
        ("""code = "a = 'x9!'; pwd = '' + a + 'Tq2'" """, ["x9!", "Tq2"]),
        (
            "pwd = cfg.db_pass2\nDB_PWD = other\nconnect(pwd=arg1)\npwd = pwd_b64\nx = {pwd: form.pass1}",
            [],
        ),
        (
            'pwd = getpass("Enter 4 digits: ")\npwd = os.environ["DB_PASS2"]\npwd = os.getenv("DB_PASS2")',
            [],
        ),
        ('pwd = f"{head1}-{tail1}"; log("pwd: " + pwd1 + " given")', []),
        (
            'PWD=\nUSER=kim4\nsecret:\n  name2: x\n"credentials": [\n  {"host1": "db"}]',
            [],
        ),
    ],
)
def test_literals_are_scored_by_the_variables_they_flow_into(text, literals):
    assert [
        text[start:end] for start, end, _ in sorted(score_literals(text))
    ] == literals


@pytest.mark.parametrize(
    "text",
    [
        'user, pwd = "kimberly", "x9!Tq2"',
        '(pwd, port, user) = ("x9!Tq2", read(), "kimberly")',
        'connect(host, pwd="x9!Tq2", user="kimberly")',
        "Hello, pwd=x9!Tq2, thanks",
        'k="x9!Tq2"\npassword = "pre-${k}"',
        'k = "x9!Tq2"\ntoken = f"Bearer {k}"',
        '$k = "x9!Tq2"; $pwd = "" . $k;',
        'pwd = backup = "x9!Tq2"',
        '{"pwd":\n    "x9!Tq2",\n "user":\n    "kimberly"}',
        'body = "{\\"pwd\\": \\"x9!Tq2\\"}"',
        'pwd = ("x9!Tq2")',
        '"pwd": ["x9!Tq2"], "users": ["kimberly"]',
        "pwd: >\n  x9!Tq2\nuser: kim4",
        "pwd:\n  x9!Tq2\nuser: kim4",
        '#define DB_PASS "x9!Tq2"\n#define PORT 5432',
        "FROM base:3.1\nENV DB_PASS x9!Tq2\nENV HOME /srv",
        'pwd = os.getenv("DB_PASS", "x9!Tq2")',
        'pwd = os.environ.get("DB2", default="x9!Tq2")',
        'pwd = os.environ.get("DB2") or "x9!Tq2"',
        "const pwd = process.env.DB2 || 'x9!Tq2';",
        "pwd=${DB2:-x9!Tq2}",
        'url = "postgres://kim:x9!Tq2@db.example:5432/shop"',
        'char pwd[16] = "x9!Tq2";',
        'var pwd string = "x9!Tq2"',
        'pwd = SecretStr("x9!Tq2")',
        f'pwd: Union[{"int, " * 50}str] | None = "x9!Tq2"',
        'size="5 pwd="x9!Tq2"',
    ],
)
def test_flags_only_the_secret_in_each_assignment_syntax(text):
    assert [text[start:end] for start, end, _ in score_literals(text)] == ["x9!Tq2"]
    assert re.search(PREFILTER_PATTERN, text)


@pytest.mark.parametrize("padding", [1_024, 300_000])
def test_long_and_exponentially_growing_values_are_scored_in_full(padding):
    assert [span[:2] for span in score_literals(f'pwd = "{"A" * padding}x9!Tq2"')] == [
        (7, padding + 13)
    ]
    doubling_code = 'a = "A"\n' + "a = a + a\n" * 3_000 + 'pwd = a + "x9!Tq2"'
    assert [
        doubling_code[start:end]
        for start, end, _ in sorted(score_literals(doubling_code))
    ] == ["A", "x9!Tq2"]


@pytest.mark.parametrize(
    "text, matches",
    [
        ('x API_KEY" : "abc+/=.', [("assign", 2, 21)]),
        ("token=abcde ſecret=abcdefg", []),
        ("secret=token=abcdef", [("assign", 0, 19)]),
        (f"AKIA{'X' * 15} AKIA{'X' * 16}", [("access", 20, 40)]),
        (f"{'a' * 23} g{'0' * 24}g", [("hex", 25, 49)]),
    ],
)
def test_patterns_drop_matches_below_min_length(text, matches):
    assert [span[:3] for span in scan_text(text) if span.by_pattern] == matches


@pytest.mark.parametrize(
    "unit",
    [
        *[
            "a=",
            'a="',
            "a = a + a\n",
            "x",
            "<a>",
            "k:'''",
            'a="b="+',
            "a=(",
            "a=f(",
            "a,",
            "a: b[",
            "a=${",
            'a=\\"',
        ],
        *[
            'a=get("b", default=',
            "://a:",
            "a: |\n",
            "a:\n",
            " ",
            "ENV a b\n",
            "a = 1 +\n",
            "a:\n- ",
        ],
    ],
)
def test_adversarial_input_is_fully_scanned_in_linear_time(unit):
    start_time = time.process_time()
    text = 'a = "q"\n' + unit * 20_000 + '\n\npwd = "x9!Tq2"'
    assert scan_text(text)[-1] == ("assign", len(text) - 7, len(text) - 1, False)
    assert time.process_time() - start_time < 10


def test_redaction_handles_edge_case_rows_and_preserves_variable_names(spark):
    long_text = "plain words\n" * 300_000
    records = [
        (1, None),
        (2, ""),
        (3, f'{long_text}token = "{"ab" * 20}"'),
        (None, "k='a b9!'; pwd=k"),
    ]
    docs = with_conflicting_columns(
        create_df(spark, DOCS_SCHEMA, records + records[-1:])
    )
    expected = [
        None,
        "",
        f'{long_text}token = "[SECRET]"',
        *["k='[SECRET]'; pwd=k"] * 2,
    ]
    assert column(redact_secrets(docs), "text") == expected
    assert column(find_secrets(redact_secrets(docs)), "spans") == [[]] * 5
    assert rows(find_secrets(documents(spark, []))) == []


def test_texts_in_later_batch_chunks_are_not_truncated(spark):
    texts = [
        f"pwd='x9!Tq{i}' " + "é " * length
        for i, length in enumerate([10, 1_200_000, 5])
    ]
    redacted = column(redact_secrets(documents(spark, texts).coalesce(1)), "text")
    assert redacted == [text[:5] + "[SECRET]" + text[11:] for text in texts]


def test_report_counts_and_hashes_only_pattern_matches(spark, tmp_path):
    documents(spark, [None, f'😀 token={"f" * 24} pwd="x9!Tq2"']).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    pattern_spans = "assign:2:32,hex:8:32"
    assert rows(secret_findings(spark, str(tmp_path))) == [
        (0, 0, 0, 0, sha256(b"").hexdigest(), ""),
        (
            1,
            1,
            0,
            1,
            sha256(pattern_spans.encode()).hexdigest(),
            pattern_spans + ",assign:38:44",
        ),
    ]


def test_sample_report_matches_reference_patterns(spark, sample_dir):
    patterns = {
        "assign": (
            r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            2,
            6,
        ),
        "access": ("AKIA[A-Z0-9]+", 0, 20),
        "hex": ("[0-9a-f]+", 0, 24),
    }
    texts = rows(
        read_table(spark, sample_dir, "documents").fillna(""), "doc_id", "text"
    )
    for (doc_id, text), (*report, spans) in zip(
        texts, rows(secret_findings(spark, sample_dir)), strict=True
    ):
        matches = sorted(
            (match.start(), pattern_index, f"{kind}:{match.start()}:{match.end()}")
            for pattern_index, (kind, (pattern, group, min_length)) in enumerate(
                patterns.items()
            )
            for match in re.finditer(pattern, text)
            if len(match[group]) >= min_length
        )
        pattern_spans = [span for *_, span in matches]
        counts = [
            sum(entry[1] == pattern_index for entry in matches)
            for pattern_index in range(3)
        ]
        assert report == [
            doc_id,
            *counts,
            sha256(",".join(pattern_spans).encode()).hexdigest(),
        ] and {*pattern_spans} <= {*spans.split(",")}
