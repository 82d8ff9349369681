"""Fault injection helpers that simulate a job crashing at a chosen step."""


class Stopped(Exception):
    """Raised to simulate a crash."""


def inject_failure_once(monkeypatch, target, method_name, after, at_call=1):
    """Patch a method to raise :class:`Stopped` on call number ``at_call`` (1-based).

    If ``after`` is true, the original method runs before the exception is raised.
    """
    original_method = getattr(target, method_name)
    calls = []

    def failing_wrapper(*args, **kwargs):
        calls.append(None)
        if len(calls) != at_call:
            return original_method(*args, **kwargs)
        if after:
            original_method(*args, **kwargs)
        raise Stopped

    monkeypatch.setattr(target, method_name, failing_wrapper)
