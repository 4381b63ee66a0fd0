-- uses: keyed_payments
-- Every debtor and date of each payment IRI that has the status failed.
SELECT DISTINCT payment, payer.customer, dated.transaction_date
FROM keyed_payments failed JOIN keyed_payments payer USING (payment) JOIN keyed_payments dated USING (payment)
WHERE failed.status = 'failed'
