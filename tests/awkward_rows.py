"""Edge-case rows for every table. All rows, including the malformed ones, are synthetic."""

import json
import random
from datetime import datetime, timedelta
from itertools import combinations

MODEL_PREFIX = "recipe_cluster_model_"
# This local time falls in the daylight saving gap of the test session's time zone.
DST_GAP_TIMESTAMP = datetime(2024, 3, 10, 2, 30, 59, 999999)
HOT_TEXT = "salt, sugar, butter, flour, eggs"
INGREDIENT_TEXTS = [
    HOT_TEXT,
    "olive oil, garlic",
    "baking powder, baking soda, vanilla",
    "soy sauce, sesame oil",
    "dark chocolate, cocoa",
    "black pepper, bay leaves",
    "yeast, warm water, rye flour",
    "lime juice",
]
EDGE_CASE_TEXTS = [
    None,
    "",
    " , ,",
    "[]",
    "all, any",
    "don't, Saffron",
    "tok86, tok147",
    "cheese (cheddar, swiss)",
    "aaa (bbb (ccc) ddd) eee",
    "sun-dried tomatoes\x1fbasil",
    "olive\xa0oil\u2028salt\u3000",
    "légume, ½cup milk, \U0001d49ccup rice, 🌶cup tea",
    "salt to  taste, c.u.p, fresh_basil",
    "ÉCLAIR\ncream\r\n",
    "---, 100g, 250 g",
]
BAD_JSON = [
    "",
    "  ",
    "null",
    "7",
    '"text"',
    "{",
    '{"NER": "salt"} x',
    '{"NER": "salt"}{}',
    "{'NER': 'salt'}",
    '{"NER": "a\tb"}',
    '{"NER": "a\\qb"}',
    '[{"NER": "salt"}, 1]',
    '[{"NER": "salt"}, null]',
    "{},{}",
]


def _records() -> list[dict]:
    values = [
        *EDGE_CASE_TEXTS,
        ["chili 🌶", "jalapeño", 2],
        250,
        True,
        {"first": "salt"},
    ]
    records = [
        {"title": n, "link": f"link-{n % 3}", "NER": ner}
        for n, ner in enumerate(values)
    ]
    return [
        *records,
        {},
        {"ner": "salt", "link": ""},
        {"": None, "link": None, "NER": "rice"},
    ]


def _make_messages() -> list[tuple]:
    payloads = [json.dumps(record).encode() for record in _records()]
    payloads += [
        None,
        b'{"title": "caf\xe9"}',
        b"[{}]",
        *[text.encode() for text in BAD_JSON],
    ]
    interval = timedelta(seconds=15)
    edge_cases = [
        (
            "recipe_topic",
            90,
            50_000 * n - 7,
            DST_GAP_TIMESTAMP + n % 7 * interval,
            None,
            payload,
        )
        for n, payload in enumerate(payloads)
    ]
    hot_payload = json.dumps({"link": "hot", "NER": HOT_TEXT}).encode()
    burst = [
        ("recipe_topic", 91, 65_400 + n, DST_GAP_TIMESTAMP, None, hot_payload)
        for n in range(250)
    ]
    other_topic = [("Recipe_Topic", 90, 1, DST_GAP_TIMESTAMP, None, b"{}")]
    invalid_only_partition = [("recipe_topic", 92, 5, DST_GAP_TIMESTAMP, None, b"x")]
    return edge_cases + burst + other_topic + invalid_only_partition + [burst[3]] * 250


def _make_batch_files() -> list[tuple]:
    well_formed = {
        "recipes_batch_20240310_023000_9.json": _records(),
        "recipes_batch_20240310_023000_10.json": {"NER": "lone object"},
        "recipes_batch_20240230_120000_1.json": [],
        "recipes_batch_20240310_235960_1.json": [{"title": "no ingredients"}],
        f"recipes_batch_20240310_120000_{'9' * 19}.json": [
            {"link": "hot", "NER": HOT_TEXT}
        ]
        * 100,
        "recipes_batch_20240310_120000_1.JSON": [{"NER": "ignored"}],
        "\U0001f336.json": [
            {"NER": f"{a}, {b}"} for a, b in combinations(INGREDIENT_TEXTS, 2)
        ],
        "\uff21.json": [{"NER": None}],
    }
    files = [
        (name, "\n " + json.dumps(value, ensure_ascii=False))
        for name, value in well_formed.items()
    ]
    return files + [
        (f"{'az'[n > 2]}_broken_{n}.json", text) for n, text in enumerate(BAD_JSON)
    ]


def _make_csv_files() -> list[tuple]:
    return [
        ("empty.csv", ""),
        ("header.csv", "title,NER"),
        (
            "repeated.csv",
            'NER,title,ner,NER,\r\na,"x ""y""\r\nz",b,c,d,e\r\n\r\n,\r\n""\r\nshort',
        ),
        (
            "spaces.csv",
            '"title",link\n \n \\" , 9" dish\n\n"",é🌶\nlone\rreturn,"a,b"\n',
        ),
    ]


def _make_requests() -> list[tuple]:
    bodies = [json.dumps({"ingredients": record.get("NER")}) for record in _records()]
    bodies += [
        None,
        "{}",
        '{"Ingredients": "salt"}',
        '{"x": {"ingredients": "salt"}}',
        *BAD_JSON,
    ]
    model_ids = ["v1_kmeans_tfidf_k10", "forest", "twins", "nan", "", None]
    rows = [
        (
            -len(model_ids) * n - m - 1,
            DST_GAP_TIMESTAMP + timedelta(hours=11 * n),
            model_id,
            body,
        )
        for n, body in enumerate(bodies)
        for m, model_id in enumerate(model_ids)
    ]
    return rows + [rows[1]] * 200


def _make_models() -> tuple[list[tuple], list[tuple], list[tuple]]:
    rng = random.Random(5)

    def make_vector(dim: int = 100) -> list[float]:
        return [rng.gauss(0, 0.1) for _ in range(dim)]

    shared_centre = make_vector(8000)
    ones = [1.0] * 8000
    # Two roots, a node with three children, a node with one child, and an orphaned leaf.
    hierarchy = [(-1, None), (7, None), (-2, -1), (0, -1), (1, -1), (2, -2), (9, 99)]
    words = [
        (word, make_vector())
        for word in ("salt", "sugar", "butter", "water", "garlic", "Eggs")
    ]
    words += [("zero", [0.0] * 100), ("brine", words[0][1]), ("seasalt", words[0][1])]
    models = {
        "forest": (
            "word2vec",
            None,
            None,
            [(*node, make_vector()) for node in hierarchy],
            words,
        ),
        "twins": (
            "tfidf",
            2,
            ones,
            [(5, None, shared_centre), (3, None, shared_centre)],
            [],
        ),
        "few_words": (
            "word2vec",
            -4,
            None,
            [(n, None, make_vector()) for n in range(3)],
            words[:2],
        ),
        "": ("tfidf", 1, ones, [(0, None, ones)], []),
        "nan": ("tfidf", 1, [float("nan"), *ones[1:]], [(0, None, ones)], []),
        "no_idf": ("tfidf", 1, None, [(0, None, ones)], []),
        "hole": ("tfidf", 2, ones, [(0, None, ones), (1, None, [None, *ones[1:]])], []),
        "no_top": ("tfidf", 1, ones, [(0, 0, ones)], []),
        "no_words": ("word2vec", 1, None, [(0, None, make_vector())], []),
        "narrow": (
            "word2vec",
            1,
            None,
            [(0, None, make_vector())],
            [*words, ("rye", make_vector(99))],
        ),
        "counts": ("counts", 1, ones, [(0, None, ones)], []),
    }
    entries, centres, embeddings = [], [], []
    for model_id, (method, k, idf, nodes, vocabulary) in models.items():
        entries.append((MODEL_PREFIX + model_id, True, None, method, k, idf))
        centres += [(MODEL_PREFIX + model_id, *node) for node in nodes]
        embeddings += [(MODEL_PREFIX + model_id, *word) for word in vocabulary]
    return entries, centres, embeddings


def make_edge_case_rows() -> dict[str, list[tuple]]:
    """Return the edge-case rows to add to each table, as tuples in column order."""
    entries, centres, words = _make_models()
    sites = [None, "", "Site", "site "]
    recipes = [(text, sites[n % 4]) for n, text in enumerate(EDGE_CASE_TEXTS)] + [
        (HOT_TEXT, "hot")
    ] * 260
    with_commas = ["salt,pepper", "Cheese (aged, grated)", "250", "12"]
    phrase_lists = [None, [], [None, " \xa0"], with_commas, EDGE_CASE_TEXTS]
    vectors = [
        None,
        [],
        [1.0, 2.0],
        [float("inf")] * 64,
        [None] * 64,
        *[[0.5] * 64] * 250,
    ]
    return {
        "recipes": [
            (-3 * n * n - 1, None, 'a "b"\\', None, site, text, site)
            for n, (text, site) in enumerate(recipes)
        ],
        "recipe_lists": [
            (-n - 1, None, phrases) for n, phrases in enumerate(phrase_lists)
        ],
        "csv_files": _make_csv_files(),
        "topic_messages": _make_messages(),
        "batch_files": _make_batch_files(),
        "api_requests": _make_requests(),
        "embeddings": [(-n - 1, vector) for n, vector in enumerate(vectors)],
        "model_specs": [
            ("one", "kmeans", "tfidf", 1, 0),
            ("case", "KMeans", "tfidf", 2, None),
        ],
        "saved_models": entries,
        "model_centres": centres,
        "model_words": words,
        "stop_words": [("SAFFRON",), ("o'clock",)],
    }
