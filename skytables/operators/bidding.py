"""Task-local auction round for a single block.

*Bidders* have *offers* for *lots*, each with a ``gain``. A lot has a ``price`` and at most one ``holder``, whose
*profit* is its gain minus that price. Conflicts between bidders in the same block are resolved exactly, using
shortest augmenting paths. Bidding, with a minimum increment, is only used against holders in other blocks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from skytables.plans.tasks import pickle_module_by_value

pickle_module_by_value(__name__)

LOTS_SCHEMA = "lot long, price double, holder long, profit double"

_UNASSIGNED = -1
_ROUNDING_TOLERANCE = 1e-11


def run_bidding(offers: pa.Table, step: float) -> pa.Table:
    """Reassign every bidder whose profit could improve by more than ``step``, and return the changed lots.

    ``offers`` must contain all offers of its bidders, each with its lot's price and holder. Prices never decrease.
    With a step of 0 and no holders, the resulting assignment maximises the total gain.
    """
    block = _AuctionBlock(
        offers.sort_by([("bidder", "ascending"), ("lot", "ascending")]), step
    )
    for bidder in block.release_unhappy():
        block.augment(bidder)
    block.outbid_strangers()
    return block.changed_lots()


class _AuctionBlock:
    """Auction state in block-local indices. ``_held`` maps bidders to accepted offers, ``_holder`` lots to bidders."""

    def __init__(self, offers: pa.Table, step: float) -> None:
        self._bidder_ids, starts, self._bidder = np.unique(
            offers["bidder"], return_index=True, return_inverse=True
        )
        self._lot_ids, first_offer, self._lot = np.unique(
            offers["lot"], return_index=True, return_inverse=True
        )
        self._bounds = np.append(starts, len(offers))
        self._gain = offers["gain"].to_numpy()
        self._step = step
        accepted = np.flatnonzero(
            pc.equal(offers["holder"], offers["bidder"]).fill_null(False)
        )
        self._held = np.full(len(starts), _UNASSIGNED)
        self._holder = np.full(len(first_offer), _UNASSIGNED)
        self._held[self._bidder[accepted]], self._holder[self._lot[accepted]] = (
            accepted,
            self._bidder[accepted],
        )
        self._old_holder = self._holder.copy()
        self._old_price = offers["price"].fill_null(0).to_numpy()[first_offer]
        self._of_stranger = offers["holder"].is_valid().to_numpy()[first_offer] & (
            self._holder == _UNASSIGNED
        )
        self._price = self._old_price + step * self._of_stranger
        self._worth = np.zeros(len(first_offer))
        self._reached_by = np.zeros(len(first_offer), np.int64)

    def release_unhappy(self) -> np.ndarray:
        """Unassign and return the bidders whose best offer exceeds their current profit by more than the step."""
        values = self._gain - self._old_price[self._lot]
        profits = np.where(self._held == _UNASSIGNED, 0, values[self._held])
        to_reassign = np.flatnonzero(
            np.maximum.reduceat(values, self._bounds[:-1])
            > profits + self._step + _ROUNDING_TOLERANCE
        )
        released_offers = self._held[to_reassign]
        (
            self._holder[self._lot[released_offers[released_offers != _UNASSIGNED]]],
            self._held[to_reassign],
        ) = (_UNASSIGNED, _UNASSIGNED)
        return to_reassign

    def augment(self, start_bidder: int) -> None:
        """Find and apply the highest-gain augmenting path from a bidder, and raise the prices of contested lots.

        A lot's ``_worth`` is the maximum gain of any path to it. A path ends at a lot with no local holder, or at
        a holder that becomes unassigned. Lots are visited in descending ``_worth``, as in Dijkstra's algorithm.
        """
        path_gain = self._worth
        price = self._price
        holder = self._holder
        bidder = start_bidder
        visited = []
        discovered = []
        frontier = np.zeros(0, np.int64)
        best_gain = 0.0
        last_lot = _UNASSIGNED
        upper_bound = np.inf
        loss = 0.0
        while True:
            offers = np.arange(*self._bounds[bidder : bidder + 2])
            candidate_gain = np.minimum(
                self._gain[offers] - price[self._lot[offers]] - loss, upper_bound
            )
            is_improved = candidate_gain > np.maximum(
                path_gain[self._lot[offers]], best_gain
            )
            lots = self._lot[offers[is_improved]]
            discovered.append(lots[path_gain[lots] <= best_gain])
            path_gain[lots], self._reached_by[lots] = (
                candidate_gain[is_improved],
                offers[is_improved],
            )
            if len(available := lots[holder[lots] == _UNASSIGNED]):
                last_lot = available[path_gain[available].argmax()]
                best_gain = path_gain[last_lot]
            frontier = np.concatenate([frontier, discovered[-1]])
            frontier = frontier[path_gain[frontier] > best_gain]
            if not len(frontier):
                break
            lot = frontier[path_gain[frontier].argmax()]
            frontier = frontier[frontier != lot]
            bidder = holder[lot]
            upper_bound = path_gain[lot]
            visited.append(lot)
            loss = max(self._gain[self._held[bidder]] - price[lot], 0) - upper_bound
            if -loss > best_gain:
                best_gain, last_lot = -loss, lot
        price[visited] += path_gain[visited] - best_gain
        path_gain[np.concatenate(discovered)] = 0
        self._shift(last_lot)

    def outbid_strangers(self) -> None:
        """Raise the price of each lot won from another block until it ties with the winner's second-best option."""
        values = self._gain - self._price[self._lot]
        winners = self._holder[self._of_stranger & (self._holder != _UNASSIGNED)]
        winning_offers = self._held[winners]
        profits, values[winning_offers] = values[winning_offers], 0
        self._price[self._lot[winning_offers]] += np.maximum(
            profits - np.maximum.reduceat(values, self._bounds[:-1])[winners], 0
        )

    def changed_lots(self) -> pa.Table:
        """Return the lots whose price or holder changed, including those that became unassigned."""
        price_increased = (self._holder != _UNASSIGNED) & (
            self._price > self._old_price
        )
        lots = np.flatnonzero(price_increased | (self._holder != self._old_holder))
        holders = self._holder[lots]
        prices = self._price[lots]
        holder_ids = pa.array(self._bidder_ids[holders], mask=holders == _UNASSIGNED)
        profits = self._gain[self._held[holders]] - prices
        return pa.table(
            {
                "lot": self._lot_ids[lots],
                "price": prices,
                "holder": holder_ids,
                "profit": profits,
            }
        )

    def _shift(self, lot: int) -> None:
        """Backtrack from the last lot of an augmenting path, assigning each lot to the bidder that reached it."""
        if lot != _UNASSIGNED and self._holder[lot] != _UNASSIGNED:
            self._held[self._holder[lot]] = _UNASSIGNED
        while lot != _UNASSIGNED:
            offer = self._reached_by[lot]
            bidder = self._bidder[offer]
            released_offer, self._held[bidder], self._holder[lot] = (
                self._held[bidder],
                offer,
                bidder,
            )
            lot = (
                _UNASSIGNED
                if released_offer == _UNASSIGNED
                else self._lot[released_offer]
            )
