"""Fault injection helpers that fail a job at specific points."""

from cardwarden.sources.paths import Folder


class InjectedFailure(Exception):
    pass


def fail_before_commit(monkeypatch, table):
    """Raise ``InjectedFailure`` once, after the table's next load is written but before it is committed."""
    original_rename = Folder.rename_child

    def failing_rename(folder, old_name, new_name):
        if not folder.qualified.endswith(f"/{table.name}"):
            return original_rename(folder, old_name, new_name)
        monkeypatch.setattr(Folder, "rename_child", original_rename)
        raise InjectedFailure(table.name)

    monkeypatch.setattr(Folder, "rename_child", failing_rename)


def fail_after_call(monkeypatch, target, name):
    """Raise ``InjectedFailure`` once, immediately after the next call to the named function completes."""
    original_func = getattr(target, name)

    def call_then_fail(*args, **kwargs):
        original_func(*args, **kwargs)
        monkeypatch.setattr(target, name, original_func)
        raise InjectedFailure(name)

    monkeypatch.setattr(target, name, call_then_fail)
