"""Small test tables that cover edge cases. All texts and values are synthetic."""

import math
from datetime import UTC, datetime, timedelta

from tests.support import append_parquet_file

NAN, INF = math.nan, math.inf
WHITE_SPACE = "".join(chr(code) for code in range(0x3100) if chr(code).isspace())
STOP_WORDS = ["the", "the", "don't", "a", "The", "été"]

TEXTS = [
    None,
    "",
    "  ",
    "nan",
    "?!,",
    "x".join(WHITE_SPACE) + "\u200b zero\u00adwidth",
    "ǅ Ⓐ É ß İ ª 𝐀𝐁 😀! Ⅳ ½² x²",
    "The THE the! don't Don't? a,b $+<=>^`|~ “quoted” it’s a-b under_score",
    "ab ab ab ab ab",
    "ab ab ab ab ab",
    "one x two. Three—four\r\nfive étude ÉTÉ",
    "ｆｕｌｌ 𝐚𝐛 ｆｕｌｌ 𝐚𝐛 霧谷 影",
    " ".join(f"w{index % 37} the" for index in range(900)),
]


def at(minutes: float) -> datetime:
    return datetime(2025, 3, 30, tzinfo=UTC) + timedelta(minutes=minutes)


def _make_probability_rows(
    ids: list[int], folds_by_model: dict[str, list[int]]
) -> list[tuple]:
    prob_vectors = [
        (0.7, 0.2, 0.1),
        (None, 0.5, 0.5),
        (NAN, NAN, None),
        (0.0, 1.0, 0.0),
        (0.4, 0.4, 0.2),
        (0.2, 0.4, 0.4),
        (1.2, -0.1, -0.1),
        (0.33, 0.33, 0.33),
        (0.0, 0.0, 1.0),
    ]
    rows = [
        (
            id_,
            model,
            fold,
            *prob_vectors[
                (id_index * (model_index + 1) + fold + model_index) % len(prob_vectors)
            ],
        )
        for model_index, (model, folds) in enumerate(folds_by_model.items())
        for id_index, id_ in enumerate(ids)
        for fold in folds or [id_index % 3 * 2]
        if (id_index + model_index + fold) % 11
    ]
    return rows + rows[::4]


def _make_loss_curve_rows() -> list[tuple]:
    loss_curves = [
        {0: 0.9, 50: 0.8, 100: 0.7, 151: 0.1},
        {0: 0.9, 1: 0.9, 50: 0.9},
        {3: NAN, 4: None, 5: -INF, 6: 0.5, 55: 0.6},
        {step: 1 - step / 10**5 for step in range(0, 9000, 40)} | {9500: 0.0},
        {4090: 0.5, 4100: 0.6, 4140: 0.6, 4141: 0.1, 8200: 0.0},
        {4090: 0.5, 4100: 0.4, 4150: 0.3, 4201: 0.2},
        {2**31 - 2: 0.5, 2**31 - 1: 0.4},
        {0: None},
    ]
    trial_ids = [
        1,
        2,
        3,
        9,
        65535,
        65536,
        2**33,
        2**33 + 1,
        2**40,
        2**40 + 1,
        2**41,
        2**42,
    ]
    rows = [
        (trial_id, 1 + index // 11, fold, step, loss)
        for index, trial_id in enumerate(trial_ids)
        for fold in range(3)
        for step, loss in loss_curves[(5 * index + fold + 6) % len(loss_curves)].items()
    ]
    return rows + rows[::3]


def write_edge_case_tables(folder) -> None:
    ids = [-5, 2**40, *range(3, 40)]
    authors = ["dvk", "lmr", "tzo", "dvk", None, "lmr", "LMR", "dvk", " lmr", "a.b`c"]
    train_rows = [
        (
            id_,
            TEXTS[index % len(TEXTS)],
            authors[index % len(authors)],
            [1, 1, 2, None, 2**35][index % 5],
        )
        for index, id_ in enumerate(ids)
    ]
    test_ids = [3, *range(100, 112)]
    valid_logits = [
        [1.0, 2.0, 3.0],
        [900.0, -900.0, 899.0],
        [2.0, 2.0, 1.0],
        [-900.0] * 3,
        [0.0, 5.0, 5.0],
        [0.1, 0.0, 0.3],
    ]
    invalid_logits = [
        None,
        [],
        [1.0, 2.0],
        [NAN, 1.0, 2.0],
        [INF, 0.0, 0.0],
        [None, 1.0, 2.0],
        [1.0] * 4,
    ]
    epoch_rows = [
        (id_, split, epoch, (valid_logits * 3 + invalid_logits)[(index + epoch) % 25])
        for split, split_ids in (
            ("val", [*ids, 999]),
            ("test", [*range(500, 508), *test_ids[1:]]),
        )
        for index, id_ in enumerate(split_ids)
        for epoch in (1, 2, 10)
    ]
    embeddings = [
        [math.sin(row * 32 + column) for column in range(32)] for row in range(30)
    ]
    embeddings += [
        None,
        [],
        [0.0] * 32,
        [1.0] * 31,
        [1.0] * 33,
        [NAN] * 32,
        [INF] + [0.0] * 31,
        [None] + [0.0] * 31,
    ]
    vector_rows = [
        (id_, embeddings[index % len(embeddings)])
        for index, id_ in enumerate([*ids, *test_ids[2:], 999])
    ]
    event_rows = [
        (1, "eval/log_loss", 1, 0.5, at(0), at(1)),
        (1, "eval/log_loss", 1, 0.5, at(0), at(900)),
        (1, "eval/log_loss", 2, 0.1, at(59.99), at(999)),
        (1, "eval/log_loss", 2, 0.5, at(60), at(61)),
        (1, "eval/log_loss", 2, NAN, at(70), at(71)),
        (1, "eval/accuracy", 1, 0.7, at(0), at(1)),
        (1, "eval/accuracy", 1, 0.8, at(0), at(2)),
        (1, "Eval/Log_Loss", 3, 0.0, at(29), at(30)),
        (2, "eval/log_loss", 2**40, 0.3, at(31), at(32)),
        (2, "eval/accuracy", 1, 0.9, at(31), at(32)),
        (3, "eval/log_loss", 1, None, at(0), at(1)),
        (3, "eval/log_loss", 2, -INF, at(0), at(950)),
    ]
    tables = {
        "train_texts": [*train_rows, (50, "only once", "solo", 77)],
        "test_texts": list(zip(test_ids, reversed(TEXTS))),
        "stop_words": [(word,) for word in STOP_WORDS],
        "oof_probs": _make_probability_rows(
            [*ids, 999], {"ensemble": [], "boosted": [], "odd/name =%": []}
        ),
        "test_probs": _make_probability_rows(
            [*test_ids, 999],
            {"ensemble": [-1], "boosted": [-1, 0], "linear": [0, 1, 2, 3, 4]},
        ),
        "epoch_logits": epoch_rows + epoch_rows[::5],
        "text_vectors": vector_rows + vector_rows[::2],
        "head_weights": [
            (
                author,
                0.25,
                [math.cos(row + column) * (column % 4) for column in range(32)],
            )
            for row, author in enumerate(["tzo", "dvk", "lmr"])
        ],
        "scalar_events": event_rows + event_rows[:3],
        "search_trials": [
            (1, 1, None),
            (2, 1, (0.1, 3, 0.5, 0.5, None)),
            (2**42, 2, (0.2, 9, 1.0, 0.6, 1e-8)),
        ],
        "search_rounds": _make_loss_curve_rows(),
    }
    for name, rows in tables.items():
        append_parquet_file(folder, name, rows[::2])
        append_parquet_file(folder, name, rows[1::2])
