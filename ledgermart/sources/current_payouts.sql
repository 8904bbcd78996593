-- Each payout's distinct rows of greatest loaddate.
-- uses: typed_payouts
SELECT DISTINCT *
FROM typed_payouts
QUALIFY rank() OVER (PARTITION BY disbursementtxnid ORDER BY loaddate DESC NULLS LAST) = 1
