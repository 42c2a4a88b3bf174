"""A small synthetic study dataset with many ties, gaps, nulls, duplicates and deliberately corrupted files."""

import random
from datetime import date

from tests.builders import (
    DAY,
    EPOCH,
    timestamp_at,
    sample,
    make_series,
    session,
    make_upload,
)

SECONDS_TO_MIDNIGHT = 14 * 3600
SUBJECTS = ("S01", "S02", "f03", "f05", "s06", "f 7", "f09")
SESSION_TYPES = ("STRESS", "AEROBIC", "ANAEROBIC")


def _generate_recording(
    rng: random.Random, subject: str, session_type: str, start: float
) -> list[dict]:
    """Generate about 25 minutes of measurements in which heart rate and skin conductance rise and then fall."""
    rows = []
    session_keys = {"subject": subject, "kind": session_type}
    amplitude = 25 if session_type == "STRESS" else rng.choice([70, 115, 130])
    for second in range(0, 1500, 12):
        if second // 60 in (7, 8) and subject == "f03":
            continue
        intensity = max(0.0, 1 - abs(second - 660) / 420)
        readings = {
            "HR": 48 + round(amplitude * intensity) + rng.randint(0, 6),
            "EDA": 2 + 3 * intensity + rng.randint(0, 40) / 128,
            "TEMP": 31 + intensity + rng.randint(0, 8) / 64,
            **{
                axis: rng.randint(-150, 150) / 64
                for axis in ("ACC_X", "ACC_Y", "ACC_Z")
            },
        }
        for signal, value in readings.items():
            if rng.random() > 0.1:
                rows.append(sample(signal, start + second, value, **session_keys))
        for offset in (0.25, rng.choice([0.25, 7.5])):
            rows.append(
                sample(
                    "IBI",
                    start + second + offset,
                    rng.randint(17, 17 + amplitude) / 64,
                    **session_keys,
                )
            )
    return rows


def measurements() -> list[dict]:
    rng, rows = random.Random(11), []
    for index, subject in enumerate(SUBJECTS):
        for session_type in SESSION_TYPES[: 1 + (index + 2) % 3]:
            rows += _generate_recording(
                rng,
                subject,
                session_type,
                SECONDS_TO_MIDNIGHT - 640.5 - index % 2 * DAY,
            )
    for start in (SECONDS_TO_MIDNIGHT - 400, -40 * DAY, -95 * DAY):
        rows += _generate_recording(rng, "S01", "STRESS", start)
    rows += (
        make_series("BVP", [0.1] * 30, step=0.5)
        + make_series("SpO2", [97])
        + make_series("HR", [None] * 3, subject="f11")
    )
    rows += make_series("EDA", [0, 0, 0, 1], step=100, subject="f12") + make_series(
        "HR", [60, 61, 62], subject="f12"
    )
    rows += make_series("HR", [70, 9000], start=-25 * 365 * DAY) + make_series(
        "TEMP", [33, -40], start=-800 * DAY
    )
    rows += make_series(
        "IBI",
        [0.75, 0.875] * 8,
        SECONDS_TO_MIDNIGHT + 1,
        3,
        subject="S01",
        kind="REST",
        session_id="S01_STRESS",
    )
    for row in rows:
        row["loaded_at"] = timestamp_at(rng.choice([-30, -20, 3]) * DAY)
        if rng.random() < 0.03:
            row["value"] = None
    rows += rng.sample(rows, 200)
    rows += [
        row | {"value": rng.choice([None, 1.0]), "loaded_at": timestamp_at(3 * DAY)}
        for row in rng.sample(rows, 40)
    ]
    rng.shuffle(rows)
    return rows


def sessions() -> list[dict]:
    rows = [
        session(subject, session_type, SECONDS_TO_MIDNIGHT - 640.5 - index % 2 * DAY)
        | {"duration_minutes": 25.0}
        for index, subject in enumerate(SUBJECTS[:-1])
        for session_type in SESSION_TYPES
    ]
    edge_cases = [
        session("S01", start=-95 * DAY),
        session("f09", start=None),
        session("f12"),
        session("S01", "REST"),
    ]
    return (
        rows
        + rows[:2]
        + edge_cases
        + [session("f99"), session("f05") | {"session_id": "S01_AEROBIC"}]
    )


def subjects() -> list[dict]:
    ages = {
        "S01": 30,
        "S02": None,
        "f03": 55,
        "f05": 41,
        "s06": 220,
        "f09": 25,
        "f12": 19,
        "f98": 60,
    }
    cohorts = {"S": "V1", "f": "V2"}
    return [
        {
            "subject_id": subject,
            "age": age,
            "cohort": cohorts.get(subject[0]),
            "bmi": age and 20 + age / 10,
            "enrollment_date": age and date(2024, 1 + age % 3, 1 + age % 28),
        }
        for subject, age in ages.items()
    ]


def markers() -> list[dict]:
    marker_offsets = {
        ("S01", "STRESS"): [
            -25 * 365 * DAY,
            -640.5,
            -400,
            -400,
            -399.75,
            0,
            600,
            601,
            700,
        ],
        ("S01", "AEROBIC"): [-640.5, 203.5, 30 * DAY],
        ("S02", "STRESS"): [offset - DAY for offset in (-600, -300, -60, 200, 700)],
        ("f03", "STRESS"): [-700, -280, -130, 100, 500],
        ("f05", "STRESS"): [offset - DAY for offset in (-640, -340, -40, 260)],
        ("f05", "AEROBIC"): [5],
        ("f77", "STRESS"): [1, 2],
    }
    rows = [
        {
            "subject_id": subject,
            "session_type": session_type,
            "marker_time": timestamp_at(SECONDS_TO_MIDNIGHT + offset),
        }
        for (subject, session_type), offsets in marker_offsets.items()
        for offset in reversed(offsets)
    ]
    return [*rows, {"subject_id": "S02", "session_type": "STRESS"}]


def protocol_stages() -> list[dict]:
    rows = [
        {
            "stage_id": f"{version}_{order}",
            "session_type": "STRESS",
            "protocol_version": version,
            "stage_name": name,
            "stage_order": order,
            "expected_duration_seconds": 240 if order < 4 else None,
        }
        for version in ("V1", "V2")
        for order, name in enumerate(("calm", "sums", "talk", "rest"), start=1)
    ]
    return [
        *rows,
        rows[1]
        | {"stage_id": "A", "stage_name": "quiz", "expected_duration_seconds": None},
    ]


def stress_reports() -> list[dict]:
    rng = random.Random(5)
    return [
        {
            "subject_id": subject,
            "stage_name": name,
            "self_reported_stress": rng.choice([None, 0, 2, 3, 3, 7, 11]),
        }
        for subject in SUBJECTS
        for name in ("calm", "sums", "quiz", "talk", "rest", "Rest ") * 2
    ]


def sensor_files() -> list[dict]:
    return [
        make_upload(
            "STRESS/S01/HR.csv",
            f"{EPOCH}.000000",
            "1.0",
            60,
            "",
            " 61.5\t",
            "nan",
            "6.2e1",
            "+.5",
            "7.",
        ),
        make_upload(
            "STRESS/S01/EDA.csv",
            "2025-02-15T15:30:00.2500004+05:30",
            3,
            1,
            2,
            3,
            ending="\r\n",
        ),
        make_upload(
            "STRESS/S01/ACC.csv",
            f"{EPOCH}, {EPOCH}, {EPOCH}",
            "32, 32, 32",
            "32,-64,0",
            "1,,NaN",
            "5",
            ",,",
        ),
        make_upload(
            "STRESS/S01/IBI.csv",
            "2025-02-15 10:00:00, IBI",
            "0,0.8",
            "1.75,0.75",
            "-2.5,nan",
            "3e0",
        ),
        make_upload("STRESS/S01/TEMP.csv", EPOCH, 4),
        make_upload("STRESS/S01/BVP.csv", EPOCH, 64, 1, "1e999"),
        make_upload(
            "STRESS/S01/tags.csv", EPOCH + 30, "  ", "2025-02-15T10:00:10Z", EPOCH + 30
        ),
        make_upload(
            "STRESS/f09/HR.csv", "", "  ", "2025-02-15 23:59:58", 1, 70, 71, 72, 73
        ),
        make_upload("STRESS/f09/EDA.csv", EPOCH, 4, "1,2"),
        make_upload("STRESS/f09/TEMP.csv", "2025-02-30 10:00:00", 4, 30),
        make_upload("STRESS/f09/BVP.csv", EPOCH, 0, 1),
        make_upload("STRESS/f09/ACC.csv", f"{EPOCH},a,b,c", 32, "1,2,3,4", "1,2,3,x"),
        make_upload("STRESS/f09/IBI.csv", f"{EPOCH}, IBI", "1,0.8", ",0.8"),
        make_upload("STRESS/f09/tags.csv", EPOCH, f"{EPOCH},1"),
        make_upload(
            "AEROBIC/f20/HR.csv", f"{EPOCH},bpm", "0.5,x", 180, "170,1", 100, 80
        )
        | {"modified_at": timestamp_at(0)},
        make_upload("AEROBIC/f20/EDA.csv", EPOCH),
        make_upload("AEROBIC/f20/TEMP.csv", 32.5, 32, 31.5),
        make_upload("AEROBIC/f20/BVP.csv", EPOCH, 64, "1f"),
        make_upload("AEROBIC/f20/IBI.csv", f"{EPOCH}, IBI", "offset,interval", "1,1"),
        make_upload("AEROBIC/f20/tags.csv"),
        make_upload("AEROBIC/f20/old/HR.csv", EPOCH, 1, 1),
        make_upload("AEROBIC/S 21+é%20/HR.csv", f"{EPOCH}\n1\n99", ending=""),
        make_upload("AEROBIC/S 21+é%20/EDA.csv"),
        make_upload("ANAEROBIC/f21/HR.csv", EPOCH, "1e-12", 60, 61),
        make_upload("ANAEROBIC/f21/EDA.csv", EPOCH, "1e-12", 2),
        make_upload(
            "ANAEROBIC/f21/IBI.csv", f"{EPOCH}, IBI", "1,0.8", "2,0.8", "-7e10,0.8"
        ),
        make_upload("ANAEROBIC/f22/notes.txt", "müde"),
        make_upload("ANAEROBIC/f23/HR.csv", EPOCH, 1, 90),
        make_upload("ANAEROBIC/f24/HR.csv", EPOCH, 1, 90),
        make_upload("ANAEROBIC/f24/hr.csv", EPOCH, 1, 90),
        make_upload("aerobic/f25/HR.csv", EPOCH, 1, 90),
        make_upload("STRESS/HR.csv", EPOCH, 1, 90),
    ]


def known_issues() -> list[dict]:
    issues = [
        ("f23", "ANAEROBIC", "split_data"),
        ("f24", "ANAEROBIC", "test_not_performed"),
        ("f20", "AEROBIC", "Split_data"),
        ("f09", "STRESS", ""),
        ("f30", "STRESS", "duplicated_data"),
    ]
    return [
        dict(zip(("subject_id", "session_type", "issue"), issue, strict=True))
        for issue in issues
    ]


def subject_info() -> list[dict]:
    lines = [
        ("S01", " m\t", "3*0", "180**", " 81 *"),
        ("S01", "f", "31.0", "180", "81"),
        ("f20", "f", "20", "1.7e2", "60"),
        ("f20", "weiß", "+21", "170", "61."),
        (' f"2,1 ', "", "44", "0", "70"),
        ("f\n22", None, "-3", "160", ".5"),
        ("f\\23", "F 2", "50", "160", "70"),
        ("f09", "f", "50", "160", "70"),
        ("f24", "m", "9223372036854775808", "160", "70"),
        ("f25", "m", "40", "nan", "70"),
        ("f26", "m", "40", "160", "70,5"),
        ("f27", "m", "٤٠", "160", "1e999"),
        ("", "m", "40", "160", "70"),
        (None, None, None, None, None),
    ]
    columns = ("line_no", "info", "gender", "age", "height_cm", "weight_kg")
    return [
        dict(zip(columns, (line_no, *line), strict=True))
        for line_no, line in enumerate(lines)
    ]


def job_log() -> list[dict]:
    rng, rows = random.Random(3), []
    for index in range(400):
        creation_offset = (
            rng.choice([-100, -84.5, -24.5, -14.4, -1, 0, 9]) * DAY
            + rng.randint(0, 8) * 300
        )
        rows.append(
            {
                "job_id": f"job{index}",
                "user_email": rng.choice([None, "a@example.org", "b@example.org"]),
                "query": rng.choice([None, "SELECT 1", "select 1", f"SELECT {index}"]),
                "creation_time": timestamp_at(creation_offset),
                "start_time": timestamp_at(creation_offset + 0.7),
                "end_time": rng.choice(
                    [
                        None,
                        timestamp_at(creation_offset + 3.2),
                        timestamp_at(creation_offset - 1),
                    ]
                ),
                "total_slot_ms": rng.choice([None, 1005, 125]),
                "total_bytes_processed": rng.choice([None, 0, 2**27]),
                "total_bytes_billed": rng.choice(
                    [None, 0, 2**27, 2**33, 100 * 2**30, 2**38]
                ),
                "cache_hit": rng.choice([None, True, False]),
                "statement_type": rng.choice(["SELECT"] * 5 + [None, "select"]),
                "job_type": rng.choice(["QUERY"] * 5 + ["LOAD"]),
                "state": rng.choice(["DONE"] * 5 + ["RUNNING"]),
                "error_result": rng.choice([None] * 5 + ["quota"]),
            }
        )
    return rows


def table_stats() -> list[dict]:
    rng = random.Random(2)
    table_names = [
        "dim",
        "dimension",
        "Fact_x",
        "fact\n",
        "derived_é",
        "analytics_",
    ] + [f"t{n}" for n in range(40)]
    return [
        {
            "table_name": name,
            "table_type": "BASE TABLE",
            "row_count": (
                rng.choice([None, 0, 10_000, 10_001, 100_000, 100_001])
                if name[0] == "t"
                else 5
            ),
            "size_bytes": rng.choice([None, 0, 2**17, 2**27, 2**62]),
            "partitioning_type": rng.choice([None, "", "DAY"]),
            "require_partition_filter": rng.choice([None, True, False]),
            "clustering_ordinal_positions": rng.choice([None, [], [1]]),
        }
        for name in table_names
    ]


def build_tables() -> dict[str, list[dict]]:
    return {
        "measurements": measurements(),
        "dim_sessions": sessions(),
        "dim_subjects": subjects(),
        "markers": markers(),
        "protocol_stages": protocol_stages(),
        "stress_reports": stress_reports(),
        "stress_feature_users": [
            {"subject_id": subject} for subject in ("S01", "S01", "F03", "f77")
        ],
        "sensor_files": sensor_files(),
        "known_issues": known_issues(),
        "subject_info": subject_info(),
        "job_log": job_log(),
        "table_stats": table_stats(),
    }
