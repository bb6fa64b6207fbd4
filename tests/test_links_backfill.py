from urllib.parse import quote

from stampwise.operators import privacy
from stampwise.plans import privacy as privacy_jobs
from stampwise.sources.tables import scan_table
from tests import models


def test_card_links_match_plain_python(spark, sf001):
    got = {r.id: r for r in privacy_jobs.card_links(spark, sf001).collect()}
    shops = {m["id"]: m for m in models.rows(sf001, "SELECT id, slug, name FROM merchants")}
    cards = models.rows(sf001, "SELECT id, merchant_id, access_secret, card_serial, referral_code FROM customers")
    want = {}
    for c in cards:
        m = shops.get(c["merchant_id"])
        if m is None:
            continue
        base = privacy_jobs.CARD_BASE
        link = (f"{base}?secret={c['access_secret']}" if c["access_secret"] else
                f"{base}?id={c['card_serial']}" if c["card_serial"] else base)
        ref = f"{privacy_jobs.ENROL_BASE}?merchant={m['slug'] if m['slug'] is not None else 'null'}&ref=" + (
            c["referral_code"] if c["referral_code"] is not None else "null")
        text = privacy_jobs.SHARE_TEMPLATE.replace("{merchant}", m["name"] if m["name"] is not None else "null")
        text = text.replace("{link}", link)
        want[c["id"]] = (link, ref, quote(text, safe="-_.!~*'()"))
    assert {k: (r.card_link, r.referral_link, r.share_text) for k, r in got.items()} == want


def test_backfill_laws(spark, data_dir):
    root = f"{data_dir}/odd"
    cards = scan_table(spark, root, "customers")
    once = privacy.backfill_customers(cards, "2026-07-01T00:00:00Z", key="k1")
    rows = {r.id: r for r in once.collect()}
    before = {r.id: r for r in cards.collect()}
    assert set(rows) == set(before)
    for cid, b in before.items():
        a = rows[cid]
        for col in ("qr_token", "redeem_nonce", "access_secret", "consent_given", "consent_date", "updated_at"):
            assert getattr(a, col) is not None
            if getattr(b, col) is not None:
                assert getattr(a, col) == getattr(b, col)
        if b.qr_token is not None:
            assert a.qr_expires_at == b.qr_expires_at
        assert len(a.access_secret) >= 10 or b.access_secret is not None
    for col in ("qr_token", "redeem_nonce", "access_secret"):
        filled = [getattr(rows[c], col) for c, b in before.items() if getattr(b, col) is None]
        assert len(filled) == len(set(filled))
        assert not set(filled) & {getattr(b, col) for b in before.values() if getattr(b, col) is not None}
    again = {r.id: r for r in privacy.backfill_customers(once, "2026-07-02T00:00:00Z", key="k2").collect()}
    assert again == rows
