"""Know-your-customer (KYC) checks and anti-money-laundering (AML) compliance."""
