-- Exact ten nearest vectors to the key by cosine distance, ties by vec_id.
-- The three seed-0 hyperplanes are written out as literals.
WITH v AS (
  SELECT vec_id, features, [sign(features[1] * 0.46193557475331404::DOUBLE + features[2] * -0.5189271686570283::DOUBLE + features[3] * 0.2748348507002165::DOUBLE + features[4] * 0.10087401023526787::DOUBLE + features[5] * 0.19509055559440358::DOUBLE + features[6] * -0.33356320104670045::DOUBLE + features[7] * -0.229621630518563::DOUBLE + features[8] * 0.9696830803996179::DOUBLE + features[9] * 0.7583650357449603::DOUBLE + features[10] * 0.8824983589642288::DOUBLE + features[11] * -0.45009206792903034::DOUBLE + features[12] * -0.7422056982524465::DOUBLE + features[13] * -0.7067966847069636::DOUBLE + features[14] * -0.9535237550322211::DOUBLE + features[15] * 0.09347951439693114::DOUBLE + features[16] * 0.9289737213537002::DOUBLE)::INT, sign(features[1] * -0.7910186274980566::DOUBLE + features[2] * 0.2502927269311186::DOUBLE + features[3] * -0.17840760901787656::DOUBLE + features[4] * 0.552624582549865::DOUBLE + features[5] * 0.981445571429566::DOUBLE + features[6] * -0.025534305939714397::DOUBLE + features[7] * 0.49248281064466104::DOUBLE + features[8] * 0.4663041403899877::DOUBLE + features[9] * 0.6345941428186488::DOUBLE + features[10] * 0.6777807000940366::DOUBLE + features[11] * 0.05339886920973225::DOUBLE + features[12] * 0.7986700232229871::DOUBLE + features[13] * -0.7321203188262155::DOUBLE + features[14] * -0.8338752035501702::DOUBLE + features[15] * 0.9571486802956806::DOUBLE + features[16] * 0.4447142383776974::DOUBLE)::INT, sign(features[1] * 0.4300620277009488::DOUBLE + features[2] * -0.7135592293988064::DOUBLE + features[3] * -0.07408436315515421::DOUBLE + features[4] * -0.9910287956342296::DOUBLE + features[5] * -0.8570033702402118::DOUBLE + features[6] * -0.3031595404166709::DOUBLE + features[7] * -0.3224606929284928::DOUBLE + features[8] * 0.7187131027092959::DOUBLE + features[9] * 0.9430939777034255::DOUBLE + features[10] * 0.7314917604280766::DOUBLE + features[11] * 0.2251622094197363::DOUBLE + features[12] * -0.6420240309423655::DOUBLE + features[13] * -0.564859175580628::DOUBLE + features[14] * 0.7089743340845813::DOUBLE + features[15] * -0.9806530053980513::DOUBLE + features[16] * 0.38458601390586655::DOUBLE)::INT] AS h, sqrt(features[1] * features[1] + features[2] * features[2] + features[3] * features[3] + features[4] * features[4] + features[5] * features[5] + features[6] * features[6] + features[7] * features[7] + features[8] * features[8] + features[9] * features[9] + features[10] * features[10] + features[11] * features[11] + features[12] * features[12] + features[13] * features[13] + features[14] * features[14] + features[15] * features[15] + features[16] * features[16]) AS n
  FROM feature_vectors WHERE features IS NOT NULL AND len(features) = 16),
k AS (SELECT features AS kf, h AS kh, n AS kn FROM v ORDER BY vec_id LIMIT 1)
SELECT vec_id, distCol FROM (SELECT vec_id, CASE WHEN v.n = 0 OR k.kn = 0 THEN 1.0 ELSE 1.0 - (v.features[1] * k.kf[1] + v.features[2] * k.kf[2] + v.features[3] * k.kf[3] + v.features[4] * k.kf[4] + v.features[5] * k.kf[5] + v.features[6] * k.kf[6] + v.features[7] * k.kf[7] + v.features[8] * k.kf[8] + v.features[9] * k.kf[9] + v.features[10] * k.kf[10] + v.features[11] * k.kf[11] + v.features[12] * k.kf[12] + v.features[13] * k.kf[13] + v.features[14] * k.kf[14] + v.features[15] * k.kf[15] + v.features[16] * k.kf[16]) / (v.n * k.kn) END AS distCol FROM v, k)
ORDER BY distCol, vec_id LIMIT 10
