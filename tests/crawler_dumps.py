"""Reference parser for the profile dumps, built on the standard library and used to verify the jobs."""

import gzip
import io
import json
import tarfile
from collections.abc import Iterator

from tests.support import as_tuples, run_sql


def _parse_json_object(content: bytes) -> dict:
    try:
        parsed = json.loads(content.decode())
    except ValueError:
        return {}
    return parsed if isinstance(parsed, dict) else {}


def _parse_post_members(content: bytes) -> dict[str, dict]:
    try:
        with tarfile.open(fileobj=io.BytesIO(gzip.decompress(content))) as archive:
            members = {
                member.name: _parse_json_object(archive.extractfile(member).read())
                for member in archive
                if member.name.endswith(".json")
            }
    except EOFError:
        return {}
    return {
        name: posts_by_user
        for name, posts_by_user in members.items()
        if all(isinstance(posts, list) for posts in posts_by_user.values())
    }


def iter_records(data_dir: str, folder: str) -> Iterator[tuple]:
    """Yield (file path, archive member, user id, record) tuples, oldest first."""
    sql = f"SELECT file_path, file_bytes FROM crawl_files WHERE file_path LIKE 'profiles/{folder}/%'"
    for path, content in as_tuples(
        run_sql(data_dir, f"{sql} ORDER BY saved_at, file_path")
    ):
        members = (
            _parse_post_members(content)
            if folder == "posts"
            else {None: _parse_json_object(content)}
        )
        for member in sorted(members):
            yield from (
                (path, member, user_id, record)
                for user_id, record in members[member].items()
            )


def get_latest_records(data_dir: str, folder: str) -> dict:
    return {user_id: record for _, _, user_id, record in iter_records(data_dir, folder)}
