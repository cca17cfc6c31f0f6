"""Small synthetic test tables with a high rate of ties, boundary values and malformed records."""

import json
import random
from datetime import datetime, timedelta, timezone

from tests.support import INF, NAN, at

EDGE_CASE_TOPICS = ("a", "A", "", "é/x=1", "hot", "hot", "hot")
EDGE_CASE_NUMBERS = (0.0, -0.0, -1.0, NAN, INF, -INF)
EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
# Minute offsets that timestamps cluster around: two midnights and a DST transition in the test session's time zone.
CENTRE_MINUTES = (0, 1440, 69 * 1440 + 330)


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    files, lines = _generate_history(rng)
    return {
        "tick_messages": _generate_messages(rng),
        "offset_commits": _generate_offset_commits(rng),
        "bronze_ticks": _generate_ticks(rng),
        "gold_windows": _windows(rng),
        "history_files": files,
        "history_lines": lines,
    }


def _choose_with_edge_cases(
    rng: random.Random, normal_values, edge_cases, edge_case_rate: float = 0.06
):
    return rng.choice(edge_cases if rng.random() < edge_case_rate else normal_values)


def _generate_ticks(rng: random.Random, count: int = 1500) -> list[tuple]:
    """Generate ticks on a 30-second grid, or one microsecond off it, to exercise time boundaries."""
    rows = []
    for _ in range(count):
        arrival_time = at(rng.choice(CENTRE_MINUTES) + rng.randrange(-80, 80) / 2)
        delay = timedelta(
            minutes=_choose_with_edge_cases(
                rng, (0, 0, 0.5, 1), (10, 10.5, 11, 60, 1440, -5, -5.5), 0.25
            ),
            microseconds=rng.choice((0, 0, 0, 1, -1)),
        )
        event_time = _choose_with_edge_cases(
            rng, [arrival_time - delay], [EPOCH, EPOCH - timedelta(seconds=90)], 0.005
        )
        raw_timestamp = rng.choice(
            (
                event_time.isoformat(),
                event_time.isoformat(),
                str(event_time.timestamp()),
            )
        )
        price = _choose_with_edge_cases(
            rng,
            (100.0, 100.0, 100.5, 101.0, 99.75),
            (*EDGE_CASE_NUMBERS, 0.5, 1000.0),
            0.1,
        )
        volume = _choose_with_edge_cases(
            rng, (1.0, 2.5, 0.0, 10.0), (*EDGE_CASE_NUMBERS, 4e-7, 5e-7, 1.0000005)
        )
        rows.append(
            (
                rng.choice(EDGE_CASE_TOPICS),
                raw_timestamp,
                price,
                volume,
                event_time,
                arrival_time,
            )
        )
    duplicates = [
        (*row[:5], row[5] + timedelta(minutes=rng.choice((0, 1, 30, 1440))))
        for row in rows[::7]
    ]
    far_future_row = ("A", "2034-01-01", 100.0, 1.0, at(days=3653), at(1440))
    return [*rows, *duplicates, far_future_row, ("lone", "x", 1.0, 0.0, at(), at())]


def _generate_messages(rng: random.Random) -> list[tuple]:
    rows, offset = [], 2**32 - 300
    for topic, raw_timestamp, price, volume, event_time, arrival_time in sorted(
        _generate_ticks(rng, 700), key=lambda row: row[5]
    ):
        epoch_micros = (event_time - EPOCH) // timedelta.resolution
        timestamp = _choose_with_edge_cases(
            rng,
            (raw_timestamp, epoch_micros // 1000),
            (epoch_micros, None, "", "2024-02-30", True, "12:00:00"),
        )
        fields = {
            "timestamp": timestamp,
            "price": _choose_with_edge_cases(rng, [price], [str(price), None]),
            "volume": volume,
        }
        base_payload = json.dumps(fields)
        edge_case_payloads = (
            base_payload[:-3],
            f"[{base_payload}]",
            base_payload + " {}",
            base_payload.replace("volume", "Volume"),
            json.dumps(
                {"prior": fields, **fields, "tags": [1], "note": '"}\\'}, indent=1
            ),
            "{}",
            "",
            None,
        )
        payload = _choose_with_edge_cases(rng, [base_payload], edge_case_payloads, 0.15)
        offset += rng.choice((1, 1, 2))
        rows.append(
            (
                topic,
                rng.randrange(2),
                offset,
                arrival_time,
                None,
                payload and payload.encode(),
            )
        )
    return [*rows, ("junk", 0, 5, at(), b"key", b"\xff\xfe")]


def _generate_offset_commits(rng: random.Random) -> list[tuple]:
    return [
        (
            rng.choice((*EDGE_CASE_TOPICS, "gone")),
            rng.randrange(3),
            rng.choice(("bronze-job", "bronze-job", "Bronze-job")),
            rng.choice((None, 0, 2**32, 2**32 + 300, 2**32 + 301, 2**40)),
            at(rng.randrange(3)),
        )
        for _ in range(50)
    ] + [("a", 0, "silent-job", None, at())]


def _windows(rng: random.Random) -> list[tuple]:
    rows = []
    for topic in sorted(set(EDGE_CASE_TOPICS)):
        price, stale_minutes_left = 100.0, 0
        for minute in (
            centre + step for centre in CENTRE_MINUTES for step in range(-70, 70)
        ):
            stale_minutes_left = (
                7
                if rng.random() < 0.02 or minute % 1440 == 1437
                else max(0, stale_minutes_left - 1)
            )
            price *= 1 if stale_minutes_left else 1 + rng.gauss(0, 0.003)
            if rng.random() > 0.05:
                values = _choose_with_edge_cases(
                    rng, [price], EDGE_CASE_NUMBERS, 0.02
                ), _choose_with_edge_cases(
                    rng, (1.0, 2.0, 0.0), (*EDGE_CASE_NUMBERS, 50.0)
                )
                rows.append((topic, at(minute), at(minute + 1), *values))
    duplicate_series = [("twin", *row[1:]) for row in rows if row[0] == "a"]
    constant_series = [
        ("flat", at(minute), at(minute + 1), 5.0, 0.0) for minute in range(-20, 1500)
    ]
    return [
        *rows,
        *duplicate_series,
        *constant_series,
        ("lone", EPOCH - timedelta(minutes=1), EPOCH, 1.0, 1.0),
    ]


def _generate_history(rng: random.Random) -> tuple[list[tuple], list[tuple]]:
    csv_layouts = (
        (
            "Open time,Open,High,Low,Close,Volume",
            "{time},{other},101,{other},{price},{volume}",
        ),
        (
            '"VOLUME","a ""note"", here","close","Time"',
            '"{volume}","x,""y""","{price}","{time}"',
        ),
        ("time,Close,close,base_volume", "{time},7,{price},{volume}"),
        ("when,last,qty", "{time},{price},{volume}"),
        ("time, close, volume", "{time},{price},{volume}"),
        ("\ufefftime,close,volume", "{time},{price},{volume}"),
        ("0,1,2", "{time},{price},{volume}"),
        ("", "{time},{price},{volume}"),
    )
    numeric_edge_cases = (
        "",
        "n/a",
        " 2.5 ",
        "NaN",
        "-Infinity",
        "+1e2",
        "0",
        "-1",
        "1d",
        "inf",
        ".5",
        "1_0",
    )
    files = []
    lines = [(999, 0, "time,close,volume"), (999, 1, "1704067200,1,1")]
    for file_id in range(-1, 30):
        header, row_template = csv_layouts[file_id % len(csv_layouts)]
        preferred_columns = rng.choice(
            ((None, None, None), ("when", "last", "qty"), (None, "Open", None))
        )
        preferred_columns = ("0", "1", "2") if header == "0,1,2" else preferred_columns
        file_name = rng.choice(("x.csv", "../x.csv.gz"))
        delivered_at = rng.choice((None, at(), at(1)))
        files.append(
            (
                file_id,
                rng.choice(EDGE_CASE_TOPICS),
                file_name,
                delivered_at,
                *preferred_columns,
            )
        )
        file_lines, start_minute = [header], rng.choice(
            (*CENTRE_MINUTES, -(10**6))
        ) - rng.randrange(40)
        for minute in range(start_minute, start_minute + rng.choice((0, 40, 40, 90))):
            event_time = at(minute - _choose_with_edge_cases(rng, [0], [1, 5]))
            timestamp_variants = (
                f"{event_time:%Y-%m-%d %H:%M:%S}",
                str(int(event_time.timestamp()) * 1000 + 500),
            )
            line = row_template.format(
                time=_choose_with_edge_cases(
                    rng, timestamp_variants, ("", "soon", " 1704067200")
                ),
                price=_choose_with_edge_cases(
                    rng, ("100", "100.0", "100.05", "102"), numeric_edge_cases
                ),
                volume=_choose_with_edge_cases(rng, ("1", "2.5"), numeric_edge_cases),
                other=_choose_with_edge_cases(rng, ("99",), numeric_edge_cases),
            )
            file_lines.append(
                _choose_with_edge_cases(
                    rng,
                    [line],
                    ("", header, f"{line},more", line.rpartition(",")[0], line[:-1]),
                )
            )
        lines += [
            (file_id, line_number, text)
            for line_number, text in enumerate(file_lines)
            if (file_id, line_number) != (8, 0)
        ]
    return [*files, (500, "a", "empty.csv", None, None, None, None)], lines
