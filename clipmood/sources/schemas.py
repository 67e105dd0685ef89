"""Schemas of the tables that the jobs read."""

from collections.abc import Mapping

Columns = Mapping[str, str]

COUNTERS = ("play_count", "comment_count", "digg_count", "share_count")

_COUNTER_COLUMNS = dict.fromkeys(COUNTERS, "bigint")
_VIDEO_COLUMNS = {
    "video_id": "bigint",
    "web_video_url": "string",
    "file_name": "string",
    "author_id": "bigint",
    "caption": "string",
    "created_at": "timestamp_ntz",
    "scraped_at": "timestamp_ntz",
    **_COUNTER_COLUMNS,
}

TABLES: Mapping[str, Columns] = {
    "reviews": {
        "review_id": "bigint",
        "user_id": "bigint",
        "business_id": "bigint",
        "stars": "double",
        "useful": "int",
        "funny": "int",
        "cool": "int",
        "text": "string",
        "posted_at": "timestamp_ntz",
    },
    "short_posts": {"clean_text": "string", "category": "int"},
    "forum_comments": {"clean_comment": "string", "category": "int"},
    "post_csv_lines": {
        "line_id": "bigint",
        "file_name": "string",
        "raw_line": "string",
    },
    "video_list": _VIDEO_COLUMNS,
    "video_files": {"file_name": "string", "content": "binary"},
    "described_videos": {
        "result_id": "bigint",
        **_VIDEO_COLUMNS,
        "summary": "string",
        "object_text": "string",
    },
    "human_summaries": {
        "summary_id": "bigint",
        "web_video_url": "string",
        "summary_from_human": "string",
        "written_at": "timestamp_ntz",
    },
    "stop_words": {"word": "string"},
    "lemmas": {"word": "string", "lemma": "string"},
    "word_vectors": {"word": "string", "embedding": "array<float>"},
    "saved_networks": {
        "model_name": "string",
        "layers": "array<int>",
        "weights": "array<double>",
    },
}

ROW_IDS = {
    "reviews": "review_id",
    "post_csv_lines": "line_id",
    "described_videos": "result_id",
    "human_summaries": "summary_id",
}

# Intermediate tables written by one job and read by another.
CLEAN_CORPUS: Columns = {"clean": "string", "category": "int"}
VECTOR_DATASET: Columns = {
    "category": "int",
    "label": "int",
    "features": "array<double>",
    "side": "string",
}
CLEAN_VIDEOS: Columns = {
    "result_id": "bigint",
    "video_id": "bigint",
    **_COUNTER_COLUMNS,
    "summary": "string",
    "object_text": "string",
    "clean": "string",
    "object_clean": "string",
    "object_words": "array<string>",
}
VIDEO_PREDICTIONS: Columns = {**_COUNTER_COLUMNS, "prediction": "int"}
CURRENT_SCORES: Columns = {
    "video_id": "bigint",
    "result_id": "bigint",
    "scraped_at": "timestamp_ntz",
    **_COUNTER_COLUMNS,
    "sentiment": "string",
}


def to_ddl(columns: Columns) -> str:
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())
