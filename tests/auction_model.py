"""A plain sequential model of the auction rules, one auction at a time."""

from __future__ import annotations


def replay(reserve, calls):
    """calls: list of (seq, buyer, price, time). Returns (outcomes, book, entered, held).

    outcomes: {seq: (outcome, max_before, max_after)}; book: buyer -> price;
    entered: buyer -> seq starting the current stay; last: buyer -> seq that set
    the price; held: buyer -> accepted bids in the current stay.
    """
    book, entered, last, held = {}, {}, {}, {}
    out = {}
    for seq, buyer, price, time in sorted(calls):
        m = max(book.values()) if book else None
        if buyer is None or price is None:
            o = "rejected"
        elif not book:
            o = "accepted" if price >= reserve else "rejected"
        elif price < m:
            o = "rejected"
        elif time == -1:
            o = "withdrawn" if buyer in book else "ignored"
        else:
            o = "accepted"
        if o == "accepted":
            if buyer not in book:
                entered[buyer] = seq
                held[buyer] = 0
            book[buyer] = price
            last[buyer] = seq
            held[buyer] += 1
        elif o == "withdrawn":
            for d in (book, entered, last, held):
                d.pop(buyer)
        out[seq] = (o, m, max(book.values()) if book else None)
    return out, book, entered, last, held


def settle(reserve, book, entered):
    if not book:
        return None, reserve
    order = sorted(book, key=lambda b: (-book[b], entered[b]))
    winner = order[0]
    price = book[order[1]] if len(order) > 1 else book[winner]
    return winner, price
