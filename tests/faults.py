"""Fault injection helpers."""

from pathlib import Path


def fail_once(monkeypatch, target_cls: type, method_name: str) -> None:
    """Patch a method so that its next call raises without running the original."""
    original = getattr(target_cls, method_name)

    def restore_and_raise(*args, **kwargs):
        monkeypatch.setattr(target_cls, method_name, original)
        raise OSError("simulated outage")

    monkeypatch.setattr(target_cls, method_name, restore_and_raise)


def delete_last_commit(job_dir: Path) -> None:
    """Delete the latest checkpoint commit to simulate a crash just before that batch committed."""
    commits_dir = job_dir / "checkpoint/commits"
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)
