"""The state of clicks that wait for a purchase."""

from pyspark.sql import Row

from millrace.streaming.clicks import WaitingClicks


class Kept:
    """One key's value and timers, in memory."""

    def __init__(self):
        self.value, self.timers, self.calls = None, set(), 0

    def getValueState(self, *_):
        return self

    def get(self):
        self.calls += 1
        return self.value

    def update(self, value):
        self.calls += 1
        self.value = value

    def clear(self):
        self.calls += 1
        self.value = None

    def registerTimer(self, at):
        self.calls += 1
        self.timers.add(at)

    def deleteTimer(self, at):
        self.calls += 1
        self.timers.remove(at)


def test_clicks_of_a_key_share_one_value_and_timer():
    """Made-up clicks at times 0 to 99, which have 10 to convert."""
    kept, waiting = Kept(), WaitingClicks(10, 1000)
    waiting.init(kept)
    clicks = [Row(at=at, event_id=at, is_click=True) for at in range(100)]
    list(waiting.handleInputRows((7, 0), iter(clicks), None))
    assert kept.calls <= 3 and kept.timers == {10}
    list(waiting.handleInputRows((7, 0), iter([Row(at=99, event_id=100, is_click=False)]), None))
    assert kept.timers == {10}
    assert kept.value == (99, [*range(89)], [*range(89)])
    # A click at the instant of the last purchase is converted, also when it comes later.
    list(waiting.handleInputRows((7, 0), iter(clicks[99:]), None))
    assert kept.value == (99, [*range(89)], [*range(89)])
