"""Run parameters of the outreach cycles.

``Policy`` carries every tunable the jobs use, with production defaults.
``AS_OF`` is the clock the bundled snapshot tables are consistent with; pass
your own ``now`` when running against live tables.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timezone

AS_OF = datetime(2024, 1, 31, 0, 0, 0, tzinfo=timezone.utc)


@dataclass(frozen=True)
class Policy:
    # Sales below this are SMB, the rest Midsize.
    segment_threshold: int = 1_000_000
    # Days a finished lead waits before it may be enrolled again.
    cooldown_days: int = 90
    # Days after which a lead still active in a sequence is stale.
    stale_days: int = 90
    # Days a hard bounce is given before the lead is drained.
    bounce_grace_days: int = 7
    # Hours between two status checks of one enrolled lead.
    recheck_hours: int = 24
    # Leads examined per drain run.
    drain_queue_size: int = 50
    # Removal requests per batch.
    removal_batch: int = 5
    # Sending capacity: mailboxes x daily sends x multiplier.
    mailboxes: int = 68
    daily_sends_per_mailbox: int = 10
    inventory_multiplier: float = 13.0
    # Never enrol when the inventory reaches this many leads.
    hard_cap: int = 24_000
    # Leads enrolled per run at most.
    leads_per_run: int = 100
    # Inventory level that raises a health alert.
    inventory_alert: int = 24_500
    # Verification retry and deletion limits.
    verify_retry_minutes: int = 10
    verify_max_attempts: int = 2
    no_result_at_attempts: int = 2
    gate_recent_seconds: int = 600
    gate_max_attempts: int = 3
    deletion_max_attempts: int = 5
    deletion_queue_size: int = 30
    stale_verification_queue_size: int = 100
    default_credits: float = 0.25
    credit_cost: float = 0.01

    @property
    def capacity_limit(self) -> int:
        return int(self.mailboxes * self.daily_sends_per_mailbox * self.inventory_multiplier)

    def enrolment_target(self, inventory: int) -> int:
        """Leads to enrol this run given the current inventory."""
        if inventory >= self.hard_cap:
            return 0
        return max(0, min(self.capacity_limit - inventory, self.leads_per_run))


DEFAULT_POLICY = Policy()
