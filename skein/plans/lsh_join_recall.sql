-- Exact below-threshold ordered pairs and how many of them share a bucket.
-- The three seed-0 hyperplanes are written out as literals.
WITH v AS (
  SELECT vec_id, features, [sign(features[1] * 0.46193557475331404::DOUBLE + features[2] * -0.5189271686570283::DOUBLE + features[3] * 0.2748348507002165::DOUBLE + features[4] * 0.10087401023526787::DOUBLE + features[5] * 0.19509055559440358::DOUBLE + features[6] * -0.33356320104670045::DOUBLE + features[7] * -0.229621630518563::DOUBLE + features[8] * 0.9696830803996179::DOUBLE + features[9] * 0.7583650357449603::DOUBLE + features[10] * 0.8824983589642288::DOUBLE + features[11] * -0.45009206792903034::DOUBLE + features[12] * -0.7422056982524465::DOUBLE + features[13] * -0.7067966847069636::DOUBLE + features[14] * -0.9535237550322211::DOUBLE + features[15] * 0.09347951439693114::DOUBLE + features[16] * 0.9289737213537002::DOUBLE)::INT, sign(features[1] * -0.7910186274980566::DOUBLE + features[2] * 0.2502927269311186::DOUBLE + features[3] * -0.17840760901787656::DOUBLE + features[4] * 0.552624582549865::DOUBLE + features[5] * 0.981445571429566::DOUBLE + features[6] * -0.025534305939714397::DOUBLE + features[7] * 0.49248281064466104::DOUBLE + features[8] * 0.4663041403899877::DOUBLE + features[9] * 0.6345941428186488::DOUBLE + features[10] * 0.6777807000940366::DOUBLE + features[11] * 0.05339886920973225::DOUBLE + features[12] * 0.7986700232229871::DOUBLE + features[13] * -0.7321203188262155::DOUBLE + features[14] * -0.8338752035501702::DOUBLE + features[15] * 0.9571486802956806::DOUBLE + features[16] * 0.4447142383776974::DOUBLE)::INT, sign(features[1] * 0.4300620277009488::DOUBLE + features[2] * -0.7135592293988064::DOUBLE + features[3] * -0.07408436315515421::DOUBLE + features[4] * -0.9910287956342296::DOUBLE + features[5] * -0.8570033702402118::DOUBLE + features[6] * -0.3031595404166709::DOUBLE + features[7] * -0.3224606929284928::DOUBLE + features[8] * 0.7187131027092959::DOUBLE + features[9] * 0.9430939777034255::DOUBLE + features[10] * 0.7314917604280766::DOUBLE + features[11] * 0.2251622094197363::DOUBLE + features[12] * -0.6420240309423655::DOUBLE + features[13] * -0.564859175580628::DOUBLE + features[14] * 0.7089743340845813::DOUBLE + features[15] * -0.9806530053980513::DOUBLE + features[16] * 0.38458601390586655::DOUBLE)::INT] AS h, sqrt(features[1] * features[1] + features[2] * features[2] + features[3] * features[3] + features[4] * features[4] + features[5] * features[5] + features[6] * features[6] + features[7] * features[7] + features[8] * features[8] + features[9] * features[9] + features[10] * features[10] + features[11] * features[11] + features[12] * features[12] + features[13] * features[13] + features[14] * features[14] + features[15] * features[15] + features[16] * features[16]) AS n
  FROM feature_vectors WHERE features IS NOT NULL AND len(features) = 16),
pairs AS (
  SELECT a.vec_id AS vec_id_a, b.vec_id AS vec_id_b, CASE WHEN a.n = 0 OR b.n = 0 THEN 1.0 ELSE 1.0 - (a.features[1] * b.features[1] + a.features[2] * b.features[2] + a.features[3] * b.features[3] + a.features[4] * b.features[4] + a.features[5] * b.features[5] + a.features[6] * b.features[6] + a.features[7] * b.features[7] + a.features[8] * b.features[8] + a.features[9] * b.features[9] + a.features[10] * b.features[10] + a.features[11] * b.features[11] + a.features[12] * b.features[12] + a.features[13] * b.features[13] + a.features[14] * b.features[14] + a.features[15] * b.features[15] + a.features[16] * b.features[16]) / (a.n * b.n) END AS distCol, (a.h[1] = b.h[1] OR a.h[2] = b.h[2] OR a.h[3] = b.h[3]) AS agree
  FROM v a, v b),
exact AS (SELECT * FROM pairs WHERE distCol < 0.05)
SELECT count(*)::BIGINT AS exact_pairs, count(*) FILTER (WHERE agree)::BIGINT AS found_pairs,
       CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE agree))::DOUBLE / count(*) END AS recall FROM exact
