"""Thresholds of the card, gateway and retention rules.

All limits the jobs apply live in one frozen dataclass so a deployment can
change them in one place. The defaults are the platform's published settings.
"""

from __future__ import annotations

from dataclasses import dataclass, field


PROFILES = ("session", "token", "direct")


@dataclass(frozen=True)
class Rules:
    # Which generation of the card functions a command log follows:
    # session (cashier sessions, 60 s stamp grace; the default), token (no
    # sessions, no grace, the shop must be active, refresh by card serial
    # without a limit) or direct (cards addressed by id, the shop must be
    # active, no redemption cooldown, no refresh).
    profile: str = "session"
    # card ledger
    stamp_cooldown_s: int = 30
    redeem_cooldown_s: int = 10
    token_life_s: int = 300
    stamp_grace_s: int = 60
    preview_grace_s: int = 60
    default_target: int = 10
    # card-page token refresh limiter, per access secret
    refresh_max_calls: int = 20
    refresh_window_s: int = 60
    min_secret_len: int = 10
    # cashier sessions
    session_life_s: int = 12 * 3600
    # verification codes
    code_life_s: int = 600
    code_resend_s: int = 60
    # gateway limiter: overall and per action, per 60 s
    gateway_window_s: int = 60
    gateway_global_max: int = 200
    gateway_action_max: dict = field(
        default_factory=lambda: {"add_stamp": 60, "redeem_reward": 10, "refresh_token": 30}
    )
    gateway_default_action_max: int = 30
    # allowed browser origins of the gateway
    allowed_origins: tuple = (
        "https://stampcard.example.net",
        "http://localhost",
        "http://127.0.0.1",
    )
    # retention
    scan_retention_years: int = 2
    contact_retention_years: int = 1
    limiter_retention_s: int = 3600
    request_log_retention_s: int = 7 * 86400

    def __hash__(self):
        return hash(tuple(sorted(self.gateway_action_max.items())))


DEFAULT_RULES = Rules()
